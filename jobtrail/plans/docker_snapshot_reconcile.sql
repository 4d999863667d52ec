-- Snapshot statuses that differ from the container's previous snapshot (first always).
WITH mapped AS (
    SELECT seq, Id AS container_id, regexp_replace(Name, '^/+', '') AS name, Config.Labels AS labels,
           CASE
               WHEN coalesce(State.Running, false) OR coalesce(State.Paused, false) THEN 'started'
               WHEN State.Status = 'created' THEN 'notStarted'
               WHEN coalesce(State.OOMKilled, false) OR coalesce(State.Dead, false) THEN 'finishedWithError'
               WHEN State.Status = 'exited' THEN CASE WHEN State.ExitCode = 0 THEN 'finishedSuccessfully' ELSE 'finishedWithError' END
               ELSE 'undefined'
           END AS status,
           State.ExitCode AS exit_code, State.Status AS message, Config.Image AS image,
           coalesce(array_to_string(Config.Cmd, ' '), '') AS cmd
    FROM docker_snapshots
    WHERE Config.Labels['io.jobhub.role'] = 'jobstep'
)
SELECT seq, container_id, CASE WHEN suffix(name, '-copy') THEN left(name, length(name) - 5) WHEN suffix(name, '-upload') THEN left(name, length(name) - 7) WHEN suffix(name, '-delete') THEN left(name, length(name) - 7) ELSE name END AS job_id, CASE WHEN nullif(labels['io.jobhub.job_type'], '') IN ('copy', 'plugin', 'upload', 'delete') THEN nullif(labels['io.jobhub.job_type'], '') ELSE CASE WHEN suffix(name, '-copy') THEN 'copy' WHEN suffix(name, '-upload') THEN 'upload' WHEN suffix(name, '-delete') THEN 'delete' ELSE 'plugin' END END AS job_type,
       status, exit_code, message, image, cmd, 'docker' AS source
FROM (SELECT *, lag(status) OVER (PARTITION BY container_id ORDER BY seq) AS prev FROM mapped) m
WHERE prev IS NULL OR prev <> status
