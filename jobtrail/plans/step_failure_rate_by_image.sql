-- Finished current steps per (image, job_type) and the share that ended in error or undefined.
WITH current_rows AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY job_id, job_type ORDER BY "timestamp" DESC, seq ASC) AS rn
        FROM status_events
        WHERE NOT starts_with(status, 'confirmed_')
    ) ranked
    WHERE rn = 1
)
SELECT image, job_type, count(*) AS finished,
       count(*) FILTER (WHERE status <> 'finishedSuccessfully') AS failed,
       count(*) FILTER (WHERE status <> 'finishedSuccessfully') / count(*) AS failure_rate
FROM current_rows
WHERE status IN ('finishedSuccessfully', 'finishedWithError', 'undefined')
GROUP BY image, job_type
