SELECT policy_name, hash AS policy_hash, setting['version'] AS policy_version,
       number['min_completeness'] AS min_completeness, number['max_freshness_days'] AS max_freshness_days,
       if(text IS NULL, NULL, policies.instruction_count) AS instruction_count,
       CASE WHEN text IS NULL THEN 'unreadable'
            WHEN regexp_full_match(policy_version, version_form) IS NOT TRUE THEN 'bad_version'
            WHEN min_completeness IS NULL OR max_freshness_days IS NULL OR min_completeness > 1 THEN 'bad_threshold'
            WHEN (number['critical'] > number['high'] AND number['high'] > number['medium']) IS NOT TRUE
                THEN 'bad_boundaries'
            WHEN policies.instruction_count = 0 THEN 'no_instructions' END AS problem
FROM policies, constants
