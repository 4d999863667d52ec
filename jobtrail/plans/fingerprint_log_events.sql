-- Every log event with its id; minted from content when empty.
SELECT seq,
       CASE WHEN event_id = '' THEN substr(sha256(job_id || ':' || job_type || ':' || container_name || ':' || stream || ':' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us("timestamp") % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') END || '+00:00' || ':' || line), 1, 24) ELSE event_id END AS event_id,
       event_id = '' AS minted
FROM log_events
