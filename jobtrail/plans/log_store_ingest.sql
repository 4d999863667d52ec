-- Stored lines (every non-marker row, repeats kept) with their UTC day.
SELECT seq, ingest_ts, event_id, job_id, job_type, container_name, line, stream, "timestamp",
       CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM log_events
WHERE NOT eos
