-- Managed Kubernetes Job events (namespace default) as status events.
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
)
SELECT seq, type, job_name, CASE WHEN suffix(job_name, '-copy') THEN left(job_name, length(job_name) - 5) WHEN suffix(job_name, '-upload') THEN left(job_name, length(job_name) - 7) WHEN suffix(job_name, '-delete') THEN left(job_name, length(job_name) - 7) ELSE job_name END AS job_id, CASE WHEN coalesce(nullif(labels['io.jobhub.job_type'], ''), nullif(labels['jobhub.io/job-type'], '')) IN ('copy', 'plugin', 'upload', 'delete') THEN coalesce(nullif(labels['io.jobhub.job_type'], ''), nullif(labels['jobhub.io/job-type'], '')) ELSE CASE WHEN suffix(job_name, '-copy') THEN 'copy' WHEN suffix(job_name, '-upload') THEN 'upload' WHEN suffix(job_name, '-delete') THEN 'delete' ELSE 'plugin' END END AS job_type,
       status, image, cmd, "timestamp", 'kubernetes' AS source
FROM jobs
WHERE type IN ('ADDED', 'MODIFIED', 'LISTED')
