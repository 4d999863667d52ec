-- Current status row of every step: newest timestamp, first arrival on ties,
-- confirmation echoes ignored; empty ids replaced by the content id.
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
SELECT job_id, job_type, status, image, cmd, message, exit_code, source,
       CASE WHEN event_id = '' THEN substr(sha256(job_id || ':' || job_type || ':' || status || ':' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us("timestamp") % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') END || '+00:00'), 1, 24) ELSE event_id END AS event_id,
       "timestamp" AS updated_at
FROM current_rows
