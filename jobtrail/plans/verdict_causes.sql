-- For jobs that did not succeed: the deciding step and its current status (all steps required).
WITH registered AS (
    SELECT DISTINCT job_id FROM submissions WHERE image IS NOT NULL AND entrypoint IS NOT NULL
),
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id, job_type ORDER BY "timestamp" DESC, seq) AS rn
        FROM status_events WHERE NOT starts_with(status, 'confirmed_')) x
    WHERE rn = 1
),
per_job AS (
    SELECT r.job_id,
           max(CASE WHEN c.job_type = 'copy' THEN c.status END) AS copy_s,
           max(CASE WHEN c.job_type = 'plugin' THEN c.status END) AS plugin_s,
           max(CASE WHEN c.job_type = 'upload' THEN c.status END) AS upload_s,
           max(CASE WHEN c.job_type = 'delete' THEN c.status END) AS delete_s
    FROM registered r LEFT JOIN cur c ON c.job_id = r.job_id
    GROUP BY r.job_id
),
judged AS (
    SELECT *,
           CASE
               WHEN coalesce(copy_s = 'finishedSuccessfully', false) = false THEN 'copy'
               WHEN coalesce(plugin_s IN ('finishedSuccessfully', 'finishedWithError'), false) = false THEN 'plugin'
               WHEN coalesce(upload_s = 'finishedSuccessfully', false) = false THEN 'upload'
               WHEN coalesce(delete_s = 'finishedSuccessfully', false) = false THEN 'delete'
           END AS failing_step
    FROM per_job
),
verdicts AS (
    SELECT *, CASE WHEN failing_step IS NOT NULL THEN 'failed' ELSE plugin_s END AS verdict FROM judged
)
SELECT verdict,
       CASE WHEN verdict = 'finishedWithError' THEN 'plugin' ELSE failing_step END AS cause_step,
       CASE CASE WHEN verdict = 'finishedWithError' THEN 'plugin' ELSE failing_step END
           WHEN 'copy' THEN copy_s WHEN 'plugin' THEN plugin_s WHEN 'upload' THEN upload_s ELSE delete_s END AS cause_status,
       count(*) AS jobs
FROM verdicts
WHERE verdict IN ('finishedWithError', 'failed')
GROUP BY 1, 2, 3
