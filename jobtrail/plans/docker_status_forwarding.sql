-- Deduplicated status events of managed Docker containers, vanished containers included.
WITH managed AS (
    SELECT DISTINCT ON (seq) seq, ingest_ts, Action AS action, timeNano, Actor.ID AS container_id,
           Actor.Attributes AS attrs
    FROM docker_events
    WHERE Type = 'container' AND Actor.Attributes['io.jobhub.role'] = 'jobstep'
      AND Action IN ('create', 'start', 'die', 'kill', 'oom', 'destroy')
    ORDER BY seq
),
mapped AS (
    SELECT *, attrs['name'] AS name, TRY_CAST(attrs['exitCode'] AS INTEGER) AS code,
           CASE action WHEN 'create' THEN 'notStarted' WHEN 'start' THEN 'started'
                WHEN 'die' THEN CASE WHEN TRY_CAST(attrs['exitCode'] AS INTEGER) = 0 THEN 'finishedSuccessfully'
                                     ELSE 'finishedWithError' END
                WHEN 'kill' THEN 'finishedWithError' WHEN 'oom' THEN 'finishedWithError' END AS base
    FROM managed
),
known AS (
    SELECT container_id, ingest_ts, seq, 0 AS kind, action, base FROM mapped
    UNION ALL
    SELECT Id, ingest_ts, seq, 1, 'snapshot',
           CASE WHEN coalesce(State.Running, false) OR coalesce(State.Paused, false) THEN 'started'
                WHEN State.Status = 'created' THEN 'notStarted'
                WHEN coalesce(State.OOMKilled, false) OR coalesce(State.Dead, false) THEN 'finishedWithError'
                WHEN State.Status = 'exited' THEN
                    CASE WHEN State.ExitCode = 0 THEN 'finishedSuccessfully' ELSE 'finishedWithError' END
                ELSE 'undefined' END
    FROM docker_snapshots WHERE Config.Labels['io.jobhub.role'] = 'jobstep'
),
-- What a container last reported before its destroy, by event or snapshot, since its previous destroy.
vanished AS (
    SELECT seq FROM known
    QUALIFY action = 'destroy' AND coalesce(lag(base) OVER (PARTITION BY container_id ORDER BY ingest_ts, seq, kind), 'none')
            NOT IN ('finishedSuccessfully', 'finishedWithError', 'undefined')
),
statuses AS (
    SELECT *,
           CASE WHEN action = 'destroy' THEN CASE WHEN seq IN (SELECT seq FROM vanished) THEN 'undefined' END
                ELSE base END AS status,
           CASE WHEN timeNano IS NULL OR timeNano = 0 THEN ingest_ts
                ELSE timezone('UTC', make_timestamp(timeNano // 1000)) END AS ts
    FROM mapped
),
configs AS (
    SELECT Id, arg_max_null(Config.Image, seq) AS snap_image,
           arg_max_null(array_to_string(Config.Cmd, ' '), seq) AS snap_cmd
    FROM docker_snapshots
    GROUP BY Id
),
events AS (
    SELECT s.seq, CASE WHEN suffix(name, '-copy') THEN left(name, length(name) - 5) WHEN suffix(name, '-upload') THEN left(name, length(name) - 7) WHEN suffix(name, '-delete') THEN left(name, length(name) - 7) ELSE name END AS job_id, CASE WHEN nullif(attrs['io.jobhub.job_type'], '') IN ('copy', 'plugin', 'upload', 'delete') THEN attrs['io.jobhub.job_type'] WHEN suffix(name, '-copy') THEN 'copy' WHEN suffix(name, '-upload') THEN 'upload' WHEN suffix(name, '-delete') THEN 'delete' ELSE 'plugin' END AS job_type, s.status,
           CASE WHEN coalesce(attrs['image'], '') <> '' THEN attrs['image'] ELSE coalesce(c.snap_image, '') END AS image,
           coalesce(c.snap_cmd, '') AS cmd, s.action AS message,
           CASE WHEN s.action = 'die' THEN coalesce(s.code, -1) END AS exit_code,
           s.ts AS "timestamp"
    FROM statuses s LEFT JOIN configs c ON c.Id = s.container_id
    WHERE s.status IS NOT NULL
)
SELECT substr(sha256(job_id || ':' || job_type || ':' || status || ':' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us("timestamp") % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') END || '+00:00'), 1, 24) AS event_id,
       seq, job_id, job_type, status, image, cmd, message, exit_code, "timestamp", 'docker' AS source
FROM events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
