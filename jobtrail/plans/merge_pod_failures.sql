-- Job status changes with pod failures merged per Job name in arrival order: at most one pod
-- failure per Job lifetime, none after a final Job status; an emitted failure becomes the last status.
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
failing AS (
    SELECT seq, ingest_ts, metadata.name AS pod_name, metadata.labels AS labels,
           (list_filter(metadata.owner_references, lambda o: o.kind = 'Job'))[1].name AS job_name,
           (list_filter(list_concat(coalesce(status.container_statuses, []), coalesce(status.init_container_statuses, [])),
                        lambda c: c.state.waiting.reason IN ('ImagePullBackOff', 'ErrImagePull', 'InvalidImageName',
                                                              'CreateContainerConfigError', 'CreateContainerError')))[1] AS c,
           (list_filter(list_transform(list_concat(coalesce(status.container_statuses, []), coalesce(status.init_container_statuses, [])),
                                       lambda c: c.state.terminated.exit_code), lambda e: e IS NOT NULL))[1] AS exit_code
    FROM k8s_pods
    WHERE type IN ('ADDED', 'MODIFIED') AND metadata.labels['jobhub.io/role'] = 'jobstep'
),
rows_ AS (
    SELECT seq, ingest_ts, type, job_name, labels, status, "timestamp", '' AS message,
           CAST(NULL AS INTEGER) AS exit_code, 'job' AS origin
    FROM jobs WHERE type IN ('ADDED', 'MODIFIED', 'LISTED', 'DELETED')
    UNION ALL
    SELECT seq, ingest_ts, 'POD', job_name, labels, 'finishedWithError', ingest_ts,
           CASE WHEN coalesce(c.state.waiting.message, '') = '' THEN c.state.waiting.reason || ': pod ' || c.state.waiting.reason
                ELSE c.state.waiting.reason || ': ' || c.state.waiting.message END,
           exit_code, 'pod'
    FROM failing WHERE job_name IS NOT NULL AND c IS NOT NULL
),
lives AS (
    SELECT *, sum(CASE WHEN type = 'DELETED' THEN 1 ELSE 0 END) OVER (
        PARTITION BY job_name ORDER BY ingest_ts, seq, origin ROWS UNBOUNDED PRECEDING) AS life
    FROM rows_
),
eligible AS (
    SELECT *, type = 'POD' AND coalesce(last_value(CASE WHEN type IN ('ADDED', 'MODIFIED', 'LISTED') THEN status END IGNORE NULLS) OVER (
        PARTITION BY job_name, life ORDER BY ingest_ts, seq, origin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        NOT IN ('finishedSuccessfully', 'finishedWithError'), true) AS ok
    FROM lives
),
pods_emitted AS (
    SELECT *, ok AND sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (
        PARTITION BY job_name, life ORDER BY ingest_ts, seq, origin ROWS UNBOUNDED PRECEDING) = 1 AS pod_emit
    FROM eligible
),
lasts AS (
    SELECT *, last_value(CASE WHEN type IN ('ADDED', 'MODIFIED', 'LISTED') THEN status
                              WHEN pod_emit THEN 'finishedWithError' END IGNORE NULLS) OVER (
        PARTITION BY job_name, life ORDER BY ingest_ts, seq, origin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last
    FROM pods_emitted
)
SELECT seq, origin, job_name, CASE WHEN suffix(job_name, '-copy') THEN left(job_name, length(job_name) - 5) WHEN suffix(job_name, '-upload') THEN left(job_name, length(job_name) - 7) WHEN suffix(job_name, '-delete') THEN left(job_name, length(job_name) - 7) ELSE job_name END AS job_id, CASE WHEN coalesce(nullif(labels['io.jobhub.job_type'], ''), nullif(labels['jobhub.io/job-type'], '')) IN ('copy', 'plugin', 'upload', 'delete') THEN coalesce(nullif(labels['io.jobhub.job_type'], ''), nullif(labels['jobhub.io/job-type'], '')) WHEN suffix(job_name, '-copy') THEN 'copy' WHEN suffix(job_name, '-upload') THEN 'upload' WHEN suffix(job_name, '-delete') THEN 'delete' ELSE 'plugin' END AS job_type, status,
       CASE WHEN origin = 'job' THEN last END AS previous_status, message, exit_code, "timestamp"
FROM lasts
WHERE pod_emit
   OR type = 'LISTED'
   OR (type IN ('ADDED', 'MODIFIED') AND (last IS NULL OR last <> status))
