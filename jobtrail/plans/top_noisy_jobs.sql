-- The ten jobs with the most stored lines and their share of all stored lines.
WITH per_job AS (SELECT job_id, count(*) AS lines FROM log_events WHERE NOT eos GROUP BY job_id)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, job_id) AS INTEGER) AS rank, job_id, lines,
       lines / (SELECT sum(lines) FROM per_job) AS share
FROM per_job
ORDER BY lines DESC, job_id
LIMIT 10
