-- Submissions validated, defaulted and labelled; all steps required.
WITH firsts AS (
    SELECT job_id, min(seq) AS first_seq
    FROM submissions WHERE image IS NOT NULL AND entrypoint IS NOT NULL
    GROUP BY job_id
)
SELECT s.seq, s.job_id,
       CASE WHEN s.image IS NULL OR s.entrypoint IS NULL THEN 'invalid'
            WHEN s.seq = f.first_seq THEN 'registered' ELSE 'already_started' END AS outcome,
       s.image, s.entrypoint,
       CASE WHEN s.image IS NULL OR s.entrypoint IS NULL THEN s.type ELSE coalesce(s.type, 'ds') END AS type,
       CASE WHEN s.image IS NULL OR s.entrypoint IS NULL THEN s.args ELSE coalesce(s.args, []::VARCHAR[]) END AS args,
       CASE WHEN s.image IS NULL OR s.entrypoint IS NULL THEN s.cpu_limit ELSE coalesce(s.cpu_limit, 1000) END AS cpu_limit,
       CASE WHEN s.image IS NULL OR s.entrypoint IS NULL THEN s.memory_limit ELSE coalesce(s.memory_limit, 300) END AS memory_limit,
       CASE WHEN s.image IS NULL OR s.entrypoint IS NULL THEN s.gpu_limit ELSE coalesce(s.gpu_limit, 0) END AS gpu_limit,
       CASE WHEN s.image IS NULL OR s.entrypoint IS NULL THEN s.number_of_workers ELSE coalesce(s.number_of_workers, 1) END AS number_of_workers,
       CASE WHEN s.image IS NULL OR s.entrypoint IS NULL THEN s.env ELSE coalesce(s.env, []::VARCHAR[]) END AS env,
       CASE WHEN s.image IS NULL OR s.entrypoint IS NULL THEN s.auid ELSE coalesce(s.auid, 'cube') END AS auid,
       CASE WHEN s.image IS NULL OR s.entrypoint IS NULL THEN NULL ELSE ['copy', 'plugin', 'upload', 'delete'] END AS required_steps,
       CASE WHEN s.image IS NULL OR s.entrypoint IS NULL THEN NULL ELSE 'copy' END AS first_step
FROM submissions s
LEFT JOIN firsts f ON f.job_id = s.job_id
