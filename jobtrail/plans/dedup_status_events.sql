-- First arrival (lowest seq) of every status event id; empty ids become content ids.
WITH ided AS (
    SELECT * REPLACE (CASE WHEN event_id = '' THEN substr(sha256(job_id || ':' || job_type || ':' || status || ':' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us("timestamp") % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') END || '+00:00'), 1, 24) ELSE event_id END AS event_id)
    FROM status_events
)
SELECT seq, event_id, job_id, job_type, status, previous_status, image, cmd, message,
       exit_code, "timestamp", source
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS rn FROM ided) r
WHERE rn = 1
