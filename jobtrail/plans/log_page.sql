-- First page (1,000 lines) of every job's log counted from the newest line, oldest first.
WITH stored AS (SELECT * FROM log_events WHERE NOT eos),
ranked AS (
    SELECT job_id, seq, "timestamp", line,
           row_number() OVER (PARTITION BY job_id ORDER BY "timestamp" DESC, seq DESC) AS r,
           count(*) OVER (PARTITION BY job_id) AS total
    FROM stored
)
SELECT job_id,
       CAST(least(1000, total) - r + 1 AS INTEGER) AS position,
       seq, "timestamp", line, total
FROM ranked
WHERE r <= 1000
