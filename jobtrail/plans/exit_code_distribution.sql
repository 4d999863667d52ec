-- Finished current steps per (job_type, status, exit_code).
WITH current_rows AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY job_id, job_type ORDER BY "timestamp" DESC, seq ASC) AS rn
        FROM status_events
        WHERE NOT starts_with(status, 'confirmed_')
    ) ranked
    WHERE rn = 1
)
SELECT job_type, status, exit_code, count(*) AS steps
FROM current_rows
WHERE status IN ('finishedSuccessfully', 'finishedWithError', 'undefined')
GROUP BY job_type, status, exit_code
