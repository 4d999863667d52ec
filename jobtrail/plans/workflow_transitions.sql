-- Every registered job's recorded path (all steps required): four rounds of
-- "first terminal row of the current step after the previous move".
WITH sub AS (SELECT * FROM submissions ),
st AS (SELECT * FROM status_events ),
res AS (SELECT * FROM step_results ),
lg AS (SELECT * FROM log_events ),
reg AS (
    SELECT job_id, ingest_ts AS t0, seq AS s0
    FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq) AS rn
          FROM sub WHERE image IS NOT NULL AND entrypoint IS NOT NULL) f
    WHERE rn = 1
),
cand AS (
    SELECT job_id, job_type AS step, status, CAST(NULL AS VARCHAR) AS error, seq, ingest_ts, 0 AS origin
    FROM st WHERE status IN ('finishedSuccessfully', 'finishedWithError', 'undefined')
    UNION ALL
    SELECT job_id, step,
           CASE WHEN coalesce(error, '') <> '' THEN 'finishedWithError' ELSE status END,
           CASE WHEN coalesce(error, '') <> '' THEN error END, seq, ingest_ts, 1
    FROM res WHERE coalesce(error, '') <> '' OR status IN ('finishedSuccessfully', 'finishedWithError', 'undefined')
),
r0 AS (SELECT job_id, 'copy' AS next, t0 AS t, s0 AS s, 1 AS pos FROM reg),
m1 AS (
    SELECT p.job_id, p.next AS step, c.status, c.error, c.seq, c.ingest_ts, p.pos
    FROM r0 p JOIN cand c
      ON c.job_id = p.job_id AND c.step = p.next
     AND (c.ingest_ts > p.t OR (c.ingest_ts = p.t AND c.seq > p.s))
    WHERE p.next <> 'cleanup'
    QUALIFY row_number() OVER (PARTITION BY p.job_id ORDER BY c.ingest_ts, c.seq, c.origin) = 1
),
r1 AS (
    SELECT job_id,
           CASE step WHEN 'copy' THEN CASE WHEN status = 'finishedSuccessfully' THEN 'plugin' ELSE 'delete' END
                     WHEN 'plugin' THEN CASE WHEN status = 'finishedSuccessfully' THEN 'upload' ELSE 'delete' END
                     WHEN 'upload' THEN 'delete' ELSE 'cleanup' END AS next,
           ingest_ts AS t, seq AS s, pos + CASE WHEN error IS NOT NULL THEN 2 ELSE 1 END AS pos,
           step, status, error, seq
    FROM m1
),
m2 AS (
    SELECT p.job_id, p.next AS step, c.status, c.error, c.seq, c.ingest_ts, p.pos
    FROM r1 p JOIN cand c
      ON c.job_id = p.job_id AND c.step = p.next
     AND (c.ingest_ts > p.t OR (c.ingest_ts = p.t AND c.seq > p.s))
    WHERE p.next <> 'cleanup'
    QUALIFY row_number() OVER (PARTITION BY p.job_id ORDER BY c.ingest_ts, c.seq, c.origin) = 1
),
r2 AS (
    SELECT job_id,
           CASE step WHEN 'copy' THEN CASE WHEN status = 'finishedSuccessfully' THEN 'plugin' ELSE 'delete' END
                     WHEN 'plugin' THEN CASE WHEN status = 'finishedSuccessfully' THEN 'upload' ELSE 'delete' END
                     WHEN 'upload' THEN 'delete' ELSE 'cleanup' END AS next,
           ingest_ts AS t, seq AS s, pos + CASE WHEN error IS NOT NULL THEN 2 ELSE 1 END AS pos,
           step, status, error, seq
    FROM m2
),
m3 AS (
    SELECT p.job_id, p.next AS step, c.status, c.error, c.seq, c.ingest_ts, p.pos
    FROM r2 p JOIN cand c
      ON c.job_id = p.job_id AND c.step = p.next
     AND (c.ingest_ts > p.t OR (c.ingest_ts = p.t AND c.seq > p.s))
    WHERE p.next <> 'cleanup'
    QUALIFY row_number() OVER (PARTITION BY p.job_id ORDER BY c.ingest_ts, c.seq, c.origin) = 1
),
r3 AS (
    SELECT job_id,
           CASE step WHEN 'copy' THEN CASE WHEN status = 'finishedSuccessfully' THEN 'plugin' ELSE 'delete' END
                     WHEN 'plugin' THEN CASE WHEN status = 'finishedSuccessfully' THEN 'upload' ELSE 'delete' END
                     WHEN 'upload' THEN 'delete' ELSE 'cleanup' END AS next,
           ingest_ts AS t, seq AS s, pos + CASE WHEN error IS NOT NULL THEN 2 ELSE 1 END AS pos,
           step, status, error, seq
    FROM m3
),
m4 AS (
    SELECT p.job_id, p.next AS step, c.status, c.error, c.seq, c.ingest_ts, p.pos
    FROM r3 p JOIN cand c
      ON c.job_id = p.job_id AND c.step = p.next
     AND (c.ingest_ts > p.t OR (c.ingest_ts = p.t AND c.seq > p.s))
    WHERE p.next <> 'cleanup'
    QUALIFY row_number() OVER (PARTITION BY p.job_id ORDER BY c.ingest_ts, c.seq, c.origin) = 1
),
r4 AS (
    SELECT job_id,
           CASE step WHEN 'copy' THEN CASE WHEN status = 'finishedSuccessfully' THEN 'plugin' ELSE 'delete' END
                     WHEN 'plugin' THEN CASE WHEN status = 'finishedSuccessfully' THEN 'upload' ELSE 'delete' END
                     WHEN 'upload' THEN 'delete' ELSE 'cleanup' END AS next,
           ingest_ts AS t, seq AS s, pos + CASE WHEN error IS NOT NULL THEN 2 ELSE 1 END AS pos,
           step, status, error, seq
    FROM m4
),
transitions AS (
    SELECT job_id, 1 AS position, 'copy' AS current_step, 'started' AS current_step_status, 'running' AS workflow_status,
           CAST(NULL AS VARCHAR) AS error, s0 AS trigger_seq, t0 AS "timestamp" FROM reg
    UNION ALL
SELECT job_id, pos - 1 AS position, step AS current_step, 'finishedWithError' AS current_step_status, 'running' AS workflow_status, error, seq AS trigger_seq, t AS "timestamp" FROM r1 WHERE error IS NOT NULL UNION ALL
SELECT job_id, pos - 1 AS position, step AS current_step, 'finishedWithError' AS current_step_status, 'running' AS workflow_status, error, seq AS trigger_seq, t AS "timestamp" FROM r2 WHERE error IS NOT NULL UNION ALL
SELECT job_id, pos - 1 AS position, step AS current_step, 'finishedWithError' AS current_step_status, 'running' AS workflow_status, error, seq AS trigger_seq, t AS "timestamp" FROM r3 WHERE error IS NOT NULL UNION ALL
SELECT job_id, pos - 1 AS position, step AS current_step, 'finishedWithError' AS current_step_status, 'running' AS workflow_status, error, seq AS trigger_seq, t AS "timestamp" FROM r4 WHERE error IS NOT NULL UNION ALL
SELECT job_id, pos AS position, next AS current_step, 'started', 'running', CAST(NULL AS VARCHAR), seq, t FROM r1 UNION ALL
SELECT job_id, pos AS position, next AS current_step, 'started', 'running', CAST(NULL AS VARCHAR), seq, t FROM r2 UNION ALL
SELECT job_id, pos AS position, next AS current_step, 'started', 'running', CAST(NULL AS VARCHAR), seq, t FROM r3 UNION ALL
SELECT job_id, pos AS position, next AS current_step, 'started', 'running', CAST(NULL AS VARCHAR), seq, t FROM r4
)
SELECT job_id, CAST(position AS INTEGER) AS position, current_step, current_step_status, workflow_status, error,
       trigger_seq, "timestamp"
FROM transitions
