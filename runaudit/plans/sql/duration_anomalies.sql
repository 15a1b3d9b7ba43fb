SELECT * EXCLUDE (history_runs), 0.6745::DOUBLE * (value_ms - median_ms) / nullif(mad_ms, 0) AS z_score,
       if(value_ms > median_ms, 'slow', 'fast') AS direction
FROM baselines WHERE if(mad_ms = 0, value_ms <> median_ms, abs(z_score) > 3.5)
