-- Finished steps whose log was never marked complete, with their stored line count.
WITH current_rows AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY job_id, job_type ORDER BY "timestamp" DESC, seq ASC) AS rn
        FROM status_events
        WHERE NOT starts_with(status, 'confirmed_')
    ) ranked
    WHERE rn = 1
),
ledger AS (
    SELECT job_id, job_type FROM log_events WHERE eos
    UNION
    SELECT job_id, step FROM step_results
),
lines AS (
    SELECT job_id, job_type, count(*) AS n FROM log_events WHERE NOT eos GROUP BY job_id, job_type
)
SELECT c.job_id, c.job_type, c.status, c."timestamp" AS updated_at, coalesce(l.n, 0) AS lines
FROM current_rows c
LEFT JOIN lines l ON l.job_id = c.job_id AND l.job_type = c.job_type
WHERE c.status IN ('finishedSuccessfully', 'finishedWithError', 'undefined')
  AND NOT EXISTS (SELECT 1 FROM ledger g WHERE g.job_id = c.job_id AND g.job_type = c.job_type)
