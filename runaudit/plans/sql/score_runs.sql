SELECT run_id, job_id, failed_checks, semantic_failed, score, verdict, severity FROM scored
