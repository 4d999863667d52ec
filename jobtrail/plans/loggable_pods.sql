-- Pod events whose first container runs or ran, with the name their log is filed under.
SELECT seq, metadata.name AS pod_name,
       coalesce(
           (list_filter(metadata.owner_references, lambda o: o.kind = 'Job' AND coalesce(o.name, '') <> ''))[1].name,
           metadata.name) AS log_name,
       CASE WHEN status.container_statuses[1].state.running IS NOT NULL THEN 'running' ELSE 'terminated' END AS first_state
FROM k8s_pods
WHERE status.container_statuses[1].state.running IS NOT NULL
   OR status.container_statuses[1].state.terminated IS NOT NULL
