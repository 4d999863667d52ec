-- Terminal Job statuses with the first terminated exit code of their pods' main containers.
WITH jobs AS (
    SELECT seq, ingest_ts, type, metadata.name AS job_name,
           map_concat(coalesce(metadata.labels, MAP {}::MAP(VARCHAR, VARCHAR)),
                      coalesce(spec.template.metadata.labels, MAP {}::MAP(VARCHAR, VARCHAR))) AS labels,
           CASE
               WHEN coalesce(len(list_filter(status.conditions, lambda c: c.type = 'Failed' AND c.status = 'True')) > 0, false)
                   THEN 'finishedWithError'
               WHEN status.completion_time IS NOT NULL AND status.succeeded IS NOT NULL AND status.succeeded <> 0
                   THEN 'finishedSuccessfully'
               WHEN status.active IS NOT NULL AND status.active <> 0 THEN 'started'
               WHEN status.active IS NULL AND status.succeeded IS NULL AND status.failed IS NULL THEN 'started'
               ELSE 'undefined'
           END AS status,
           coalesce(spec.template.spec.containers[1].image, '') AS image,
           coalesce(array_to_string(spec.template.spec.containers[1].command, ' '), '') AS cmd,
           coalesce(status.completion_time, status.start_time, metadata.creation_timestamp, ingest_ts) AS "timestamp"
    FROM k8s_jobs
    WHERE metadata.namespace = 'default' AND metadata.labels['jobhub.io/role'] = 'jobstep'
),
codes AS (
    SELECT job_name, arg_min(code, (pod_name, pos, seq)) AS exit_code
    FROM (
        SELECT metadata.labels['job-name'] AS job_name, metadata.name AS pod_name, seq,
               generate_subscripts(status.container_statuses, 1) AS pos,
               unnest(status.container_statuses).state.terminated.exit_code AS code
        FROM k8s_pods
    ) x
    WHERE job_name IS NOT NULL AND code IS NOT NULL
    GROUP BY job_name
)
SELECT j.seq, j.job_name, j.status,
       CASE WHEN j.status IN ('finishedSuccessfully', 'finishedWithError', 'undefined') THEN c.exit_code END AS exit_code
FROM jobs j LEFT JOIN codes c ON c.job_name = j.job_name
WHERE j.type IN ('ADDED', 'MODIFIED', 'LISTED')
