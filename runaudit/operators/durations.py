"""Compare run and task durations against a rolling baseline of recent successful runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.functions.columns import named_struct
from runaudit.functions.numbers import array_median, median_and_mad
from runaudit.operators.ordered import Order, with_preceding_values
from runaudit.operators.relational import with_pushdown_barrier, top_per_key
from runaudit.operators.runs import RUN_ORDER
from runaudit.operators.timeline import RUN_KEY
from runaudit.session import materialize

# Scales a deviation in MADs to the modified z-score of Iglewicz and Hoaglin (1993).
MAD_TO_Z = 0.6745

_TIMING_COLUMNS = ("start_ms", "end_ms", "setup_ms", "queue_ms", "execution_ms")


@dataclass(frozen=True)
class BaselineRule:
    """Baseline window size, minimum number of successful runs, and z-score threshold for anomalies."""

    baseline_runs: int = 20
    min_history: int = 5
    max_z_score: float = 3.5


DEFAULT_RULE = BaselineRule()


def phase_durations(runs: DataFrame) -> DataFrame:
    """Return one row per run and ``dimension`` (setup, queue, execution or total) with a known duration."""
    durations = {
        "setup": F.col("setup_ms"),
        "queue": F.col("queue_ms"),
        "execution": F.col("execution_ms"),
        "total": F.when(F.col("start_ms") > 0, F.col("end_ms") - F.col("start_ms")),
    }
    phases = F.array(
        *(
            named_struct(dimension=F.lit(name), value_ms=duration)
            for name, duration in durations.items()
        )
    )
    return runs.select("job_id", *RUN_ORDER, "succeeded", F.inline(phases)).filter(
        F.col("value_ms") >= 0
    )


def _with_history(
    df: DataFrame, keys: Sequence[str], order: Order, value_col: str, rule: BaselineRule
) -> DataFrame:
    """Add a ``history`` of prior successful values to all rows, even failed ones, and drop rows with too few."""
    successful_value = F.when(F.col("succeeded"), F.col(value_col))
    history_df = with_preceding_values(
        df, keys, order, successful_value, rule.baseline_runs, "history"
    )
    return history_df.filter(F.size("history") >= rule.min_history)


def with_baseline(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value_col: str,
    rule: BaselineRule = DEFAULT_RULE,
) -> DataFrame:
    """Add ``history_runs``, ``median_ms`` and ``mad_ms``, keeping only rows with enough history."""
    history = F.col("history")
    stats_df = with_pushdown_barrier(
        _with_history(df, keys, order, value_col, rule),
        history_runs=F.size(history),
        usual=median_and_mad(history),
    )
    baseline_columns = [
        F.col("usual.median").alias("median_ms"),
        F.col("usual.mad").alias("mad_ms"),
    ]
    return stats_df.select(*df.columns, "history_runs", *baseline_columns)


def phase_baselines(runs: DataFrame, rule: BaselineRule = DEFAULT_RULE) -> DataFrame:
    """Return each run's phase durations with the job's baseline for each phase."""
    phases = phase_durations(
        materialize(runs.select("job_id", *RUN_ORDER, "succeeded", *_TIMING_COLUMNS))
    )
    baselines = with_baseline(
        phases, ["job_id", "dimension"], RUN_ORDER, "value_ms", rule
    )
    return baselines.select(
        "run_id",
        "dimension",
        "job_id",
        "value_ms",
        "history_runs",
        "median_ms",
        "mad_ms",
    )


def detect_anomalies(
    baselines: DataFrame, value_col: str, rule: BaselineRule = DEFAULT_RULE
) -> DataFrame:
    """Return outliers by modified z-score. If the MAD is zero, any deviation from the median is an outlier."""
    deviation = F.col(value_col) - F.col("median_ms")
    z_score = F.try_divide(MAD_TO_Z * deviation, F.col("mad_ms"))
    anomalies = baselines.filter(
        F.coalesce(F.abs(z_score) > rule.max_z_score, deviation != 0)
    )
    return anomalies.withColumns(
        {
            "z_score": z_score,
            "direction": F.when(deviation > 0, "slow").otherwise("fast"),
        }
    )


def find_most_delayed_task(
    task_runs: DataFrame, rule: BaselineRule = DEFAULT_RULE
) -> DataFrame:
    """Return the task in each run that exceeded its median duration the most."""
    tasks = materialize(task_runs.drop("start_time"))
    history_df = _with_history(
        tasks, ["job_id", "task_key"], RUN_ORDER, "duration_ms", rule
    )
    baselines = history_df.select(
        *RUN_KEY,
        "task_key",
        "duration_ms",
        array_median(F.col("history")).alias("usual_ms"),
    )
    delays = baselines.withColumn("excess_ms", F.col("duration_ms") - F.col("usual_ms"))
    return top_per_key(delays, RUN_KEY, [F.desc("excess_ms"), F.asc("task_key")])
