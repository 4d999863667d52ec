-- Per step, when its log became complete: latest marker or containerless end.
SELECT job_id, job_type, max(ingest_ts) AS flushed_at
FROM (
    SELECT job_id, job_type, ingest_ts FROM log_events WHERE eos
    UNION ALL
    SELECT job_id, step, ingest_ts FROM step_results
) t
GROUP BY job_id, job_type
