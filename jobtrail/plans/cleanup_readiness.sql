-- Jobs in cleanup at 2026-03-29: waited steps, ready, forced.
WITH sub AS (SELECT * FROM submissions WHERE ingest_ts <= TIMESTAMPTZ '2026-03-29 00:00:00+00'),
st AS (SELECT * FROM status_events WHERE ingest_ts <= TIMESTAMPTZ '2026-03-29 00:00:00+00'),
res AS (SELECT * FROM step_results WHERE ingest_ts <= TIMESTAMPTZ '2026-03-29 00:00:00+00'),
lg AS (SELECT * FROM log_events WHERE ingest_ts <= TIMESTAMPTZ '2026-03-29 00:00:00+00'),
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
),
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id, job_type ORDER BY "timestamp" DESC, seq) AS rn
        FROM st WHERE NOT starts_with(status, 'confirmed_')) x
    WHERE rn = 1
),
verdicts AS (
    SELECT r.job_id,
           CASE
               WHEN coalesce(max(CASE WHEN c.job_type = 'copy' THEN c.status END) = 'finishedSuccessfully', false) = false THEN 'failed'
               WHEN coalesce(max(CASE WHEN c.job_type = 'plugin' THEN c.status END) IN ('finishedSuccessfully', 'finishedWithError'), false) = false THEN 'failed'
               WHEN coalesce(max(CASE WHEN c.job_type = 'upload' THEN c.status END) = 'finishedSuccessfully', false) = false THEN 'failed'
               WHEN coalesce(max(CASE WHEN c.job_type = 'delete' THEN c.status END) = 'finishedSuccessfully', false) = false THEN 'failed'
               ELSE max(CASE WHEN c.job_type = 'plugin' THEN c.status END)
           END AS verdict
    FROM reg r LEFT JOIN cur c ON c.job_id = r.job_id
    GROUP BY r.job_id
),
last_move AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY position DESC) AS rn FROM transitions) x
    WHERE rn = 1
),
ledger AS (
    SELECT job_id, job_type, max(ingest_ts) AS flushed_at
    FROM (SELECT job_id, job_type, ingest_ts FROM lg WHERE eos UNION ALL SELECT job_id, step, ingest_ts FROM res) x
    GROUP BY job_id, job_type
),
waited AS (
    SELECT c.job_id, c.job_type,
           coalesce((epoch_us(TIMESTAMPTZ '2026-03-29 00:00:00+00') - epoch_us(l.flushed_at)) / 1e6 < 3600, false)
           OR (c.status IN ('finishedSuccessfully', 'finishedWithError', 'undefined') AND (epoch_us(TIMESTAMPTZ '2026-03-29 00:00:00+00') - epoch_us(c."timestamp")) / 1e6 >= 10) AS drained
    FROM cur c LEFT JOIN ledger l ON l.job_id = c.job_id AND l.job_type = c.job_type
),
readiness AS (
    SELECT m.job_id, m."timestamp" AS cleanup_started,
           coalesce(list_sort(list(w.job_type) FILTER (WHERE NOT w.drained)), []) AS waiting_on,
           coalesce(bool_and(w.drained), true) AS ready
    FROM last_move m LEFT JOIN waited w ON w.job_id = m.job_id
    WHERE m.current_step = 'cleanup'
    GROUP BY m.job_id, m."timestamp"
),
state AS (
    SELECT r.job_id,
           CASE WHEN d.job_id IS NOT NULL THEN 'completed' ELSE m.current_step END AS current_step,
           CASE WHEN d.job_id IS NOT NULL THEN v.verdict ELSE 'running' END AS status,
           r.t0 AS created_at,
           CASE WHEN d.job_id IS NOT NULL THEN TIMESTAMPTZ '2026-03-29 00:00:00+00' ELSE m."timestamp" END AS updated_at
    FROM reg r
    JOIN last_move m ON m.job_id = r.job_id
    LEFT JOIN (SELECT job_id FROM readiness
               WHERE ready OR (epoch_us(TIMESTAMPTZ '2026-03-29 00:00:00+00') - epoch_us(cleanup_started)) / 1e6 >= 60) d ON d.job_id = r.job_id
    LEFT JOIN verdicts v ON v.job_id = r.job_id
)
SELECT job_id, cleanup_started, waiting_on, ready,
       NOT ready AND (epoch_us(TIMESTAMPTZ '2026-03-29 00:00:00+00') - epoch_us(cleanup_started)) / 1e6 >= 60 AS forced
FROM readiness
