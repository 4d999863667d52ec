-- Finished steps: first 'started' time to the current (final) status time.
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
starts AS (
    SELECT job_id, job_type, min("timestamp") AS started_at
    FROM status_events
    WHERE status = 'started'
    GROUP BY job_id, job_type
)
SELECT c.job_id, c.job_type, c.status, s.started_at, c."timestamp" AS ended_at,
       (epoch_us(c."timestamp") - epoch_us(s.started_at)) / 1000000.0 AS seconds
FROM current_rows c
JOIN starts s ON s.job_id = c.job_id AND s.job_type = c.job_type
WHERE c.status IN ('finishedSuccessfully', 'finishedWithError', 'undefined')
