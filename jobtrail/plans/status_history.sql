-- Per job, the current row of each step ordered by update time, then step type.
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
SELECT job_id,
       CAST(row_number() OVER (PARTITION BY job_id ORDER BY "timestamp", job_type) AS INTEGER) AS position,
       job_type, status, image, cmd, message, exit_code, "timestamp" AS updated_at
FROM current_rows
