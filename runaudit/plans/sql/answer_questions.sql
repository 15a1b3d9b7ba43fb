WITH questions AS (
    SELECT DISTINCT request_id, source_run_id, locale, regexp_replace(message, padding, '', 'g') AS question
    FROM console_requests, constants WHERE kind = 'question'
), answers AS (
    SELECT request_id, reply, error AS call_error FROM model_calls
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY invoked_at DESC, call_id DESC) = 1
)
SELECT request_id, source_run_id,
       CASE WHEN coalesce(question, '') = '' THEN 'EMPTY'
            WHEN len(question) > 2000 THEN 'TOO_LONG'
            WHEN report_id IS NULL THEN 'NO_REPORT'
            WHEN call_error IS NOT NULL OR coalesce(reply, '') = '' THEN 'FAILED' ELSE 'ANSWERED' END AS status,
       if(coalesce(locale, 'ko') = 'ko', 'Korean', 'English') AS language,
       if(status = 'ANSWERED', reply, NULL) AS answer,
       if(status = 'ANSWERED', 'run_evidence_only', NULL) AS scope,
       if(status = 'FAILED', coalesce(left(call_error, 300), 'Model returned an empty response'), NULL) AS error
FROM questions LEFT JOIN run_reports USING (source_run_id) LEFT JOIN answers USING (request_id)
