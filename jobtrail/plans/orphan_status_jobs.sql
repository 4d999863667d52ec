-- Jobs with status events but no valid submission.
SELECT job_id, count(*) AS events, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM status_events s
WHERE NOT EXISTS (
    SELECT 1 FROM submissions u
    WHERE u.job_id = s.job_id AND u.image IS NOT NULL AND u.entrypoint IS NOT NULL)
GROUP BY job_id
