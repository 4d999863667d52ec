-- Current steps per (image, job_type, status) and their share of the (image, job_type).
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
counts AS (
    SELECT image, job_type, status, count(*) AS steps
    FROM current_rows
    GROUP BY image, job_type, status
)
SELECT image, job_type, status, steps,
       steps / sum(steps) OVER (PARTITION BY image, job_type) AS share
FROM counts
