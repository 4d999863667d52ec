-- Reserved CPU, memory and GPU hours of finished steps by user and day of their end.
WITH registered AS (
    SELECT DISTINCT ON (job_id) job_id, auid, coalesce(cpu_limit, 1000) AS cpu, coalesce(memory_limit, 300) AS memory,
           coalesce(gpu_limit, 0) AS gpu, coalesce(number_of_workers, 1) AS workers
    FROM submissions WHERE image IS NOT NULL AND entrypoint IS NOT NULL
    ORDER BY job_id, seq
),
ended AS (
    SELECT DISTINCT ON (job_id, job_type) job_id, job_type, status, "timestamp" AS ended_at
    FROM status_events WHERE NOT starts_with(status, 'confirmed_')
    ORDER BY job_id, job_type, "timestamp" DESC, seq
),
begun AS (SELECT job_id, job_type, min("timestamp") AS started_at FROM status_events WHERE status = 'started' GROUP BY ALL),
steps AS (
    SELECT auid, job_id, CAST(timezone('UTC', ended_at) AS DATE) AS day, cpu, memory,
           CASE WHEN job_type = 'plugin' THEN workers ELSE 1 END AS n, CASE WHEN job_type = 'plugin' THEN gpu ELSE 0 END AS gpu,
           greatest(epoch_us(ended_at) - epoch_us(started_at), 0) / 3600e6 AS hours
    FROM ended JOIN begun USING (job_id, job_type) JOIN registered USING (job_id)
    WHERE status IN ('finishedSuccessfully', 'finishedWithError', 'undefined')
)
SELECT auid, day, count(DISTINCT job_id) AS jobs, count(*) AS steps, sum(cpu * n * hours) / 1000 AS cpu_core_hours,
       sum(memory * n * hours) / 1024 AS memory_gib_hours, sum(gpu * n * hours) AS gpu_hours
FROM steps
GROUP BY auid, day
