-- One confirmation per terminal status event, same timestamp, content id of the new status.
SELECT seq AS source_seq,
       substr(sha256(job_id || ':' || job_type || ':confirmed_' || status || ':' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us("timestamp") % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') END || '+00:00'), 1, 24) AS event_id,
       job_id, job_type, 'confirmed_' || status AS status, status AS previous_status,
       image, cmd, 'confirmed' AS message, exit_code, "timestamp", source
FROM status_events
WHERE status IN ('finishedSuccessfully', 'finishedWithError', 'undefined')
