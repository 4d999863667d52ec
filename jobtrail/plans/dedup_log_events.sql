-- First arrival of every log event id; empty ids become content ids.
WITH ided AS (
    SELECT * REPLACE (CASE WHEN event_id = '' THEN substr(sha256(job_id || ':' || job_type || ':' || container_name || ':' || stream || ':' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us("timestamp") % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') END || '+00:00' || ':' || line), 1, 24) ELSE event_id END AS event_id)
    FROM log_events
)
SELECT seq, event_id, job_id, job_type, container_name, line, stream, eos, "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS rn FROM ided) r
WHERE rn = 1
