-- Pod failures per image and reason.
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
SELECT coalesce(c.image, '') AS image, c.state.waiting.reason AS reason,
       count(DISTINCT job_name) AS jobs, count(DISTINCT pod_name) AS pods,
       min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM failing
WHERE job_name IS NOT NULL AND c IS NOT NULL
GROUP BY 1, 2
