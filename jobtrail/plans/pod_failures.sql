-- Pods stuck on image or config errors, reported against their Job's step.
WITH failing AS (
    SELECT seq, ingest_ts, metadata.name AS pod_name, metadata.labels AS labels,
           (list_filter(metadata.owner_references, lambda o: o.kind = 'Job'))[1].name AS job_name,
           (list_filter(list_concat(coalesce(status.container_statuses, []), coalesce(status.init_container_statuses, [])),
                        lambda c: c.state.waiting.reason IN ('ImagePullBackOff', 'ErrImagePull', 'InvalidImageName',
                                                              'CreateContainerConfigError', 'CreateContainerError')))[1] AS c,
           (list_filter(list_transform(list_concat(coalesce(status.container_statuses, []), coalesce(status.init_container_statuses, [])),
                                       lambda c: c.state.terminated.exit_code), lambda e: e IS NOT NULL))[1] AS exit_code
    FROM k8s_pods
    WHERE type IN ('ADDED', 'MODIFIED') AND metadata.labels['jobhub.io/role'] = 'jobstep'
)
SELECT seq, pod_name, job_name, CASE WHEN suffix(job_name, '-copy') THEN left(job_name, length(job_name) - 5) WHEN suffix(job_name, '-upload') THEN left(job_name, length(job_name) - 7) WHEN suffix(job_name, '-delete') THEN left(job_name, length(job_name) - 7) ELSE job_name END AS job_id, CASE WHEN coalesce(nullif(labels['io.jobhub.job_type'], ''), nullif(labels['jobhub.io/job-type'], '')) IN ('copy', 'plugin', 'upload', 'delete') THEN coalesce(nullif(labels['io.jobhub.job_type'], ''), nullif(labels['jobhub.io/job-type'], '')) ELSE CASE WHEN suffix(job_name, '-copy') THEN 'copy' WHEN suffix(job_name, '-upload') THEN 'upload' WHEN suffix(job_name, '-delete') THEN 'delete' ELSE 'plugin' END END AS job_type,
       'finishedWithError' AS status, coalesce(c.image, '') AS image, '' AS cmd,
       CASE WHEN coalesce(c.state.waiting.message, '') = '' THEN c.state.waiting.reason || ': pod ' || c.state.waiting.reason
            ELSE c.state.waiting.reason || ': ' || c.state.waiting.message END AS message,
       exit_code, ingest_ts AS "timestamp"
FROM failing
WHERE job_name IS NOT NULL AND c IS NOT NULL
