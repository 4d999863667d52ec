-- Registered jobs counted by verdict (all steps required).
WITH registered AS (
    SELECT DISTINCT job_id
    FROM submissions
    WHERE image IS NOT NULL AND entrypoint IS NOT NULL
),
current_rows AS (
    SELECT job_id, job_type, status
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY job_id, job_type ORDER BY "timestamp" DESC, seq ASC) AS rn
        FROM status_events
        WHERE NOT starts_with(status, 'confirmed_')
    ) ranked
    WHERE rn = 1
),
per_job AS (
    SELECT job_id,
           max(CASE WHEN job_type = 'copy' THEN status END) AS copy_status,
           max(CASE WHEN job_type = 'plugin' THEN status END) AS plugin_status,
           max(CASE WHEN job_type = 'upload' THEN status END) AS upload_status,
           max(CASE WHEN job_type = 'delete' THEN status END) AS delete_status
    FROM current_rows
    GROUP BY job_id
),
verdicts AS (
    SELECT CASE
               WHEN coalesce(p.copy_status = 'finishedSuccessfully', false) = false THEN 'failed'
               WHEN coalesce(p.plugin_status IN ('finishedSuccessfully', 'finishedWithError'), false) = false THEN 'failed'
               WHEN coalesce(p.upload_status = 'finishedSuccessfully', false) = false THEN 'failed'
               WHEN coalesce(p.delete_status = 'finishedSuccessfully', false) = false THEN 'failed'
               ELSE p.plugin_status
           END AS verdict
    FROM registered r
    LEFT JOIN per_job p ON p.job_id = r.job_id
)
SELECT verdict, count(*) AS jobs
FROM verdicts
GROUP BY verdict
