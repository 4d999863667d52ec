-- Stored lines no older than 90 days before 2026-06-15.
SELECT seq, job_id, job_type, container_name, line, "timestamp"
FROM log_events
WHERE NOT eos AND "timestamp" >= TIMESTAMPTZ '2026-06-15 00:00:00+00' - INTERVAL 90 DAY
