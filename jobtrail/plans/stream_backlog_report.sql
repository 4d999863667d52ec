-- Stored, pending and dead entries per pipeline and shard (3 x 8 rows).
WITH grid AS (
    SELECT p.pipeline, s.shard
    FROM (VALUES ('status'), ('logs'), ('workflow')) p(pipeline),
         (SELECT CAST(range AS INTEGER) AS shard FROM range(8)) s
),
stored AS (
    SELECT stream, entry_id, split_part(stream, ':', 1) AS pipeline,
           TRY_CAST(split_part(stream, ':', 2) AS INTEGER) AS shard
    FROM stream_entries
),
tries AS (
    SELECT origin_stream, origin_id, count(DISTINCT attempted_at) AS n
    FROM delivery_attempts GROUP BY origin_stream, origin_id
),
counts AS (
    SELECT s.pipeline, s.shard, count(*) AS stored_rows,
           count(*) FILTER (WHERE t.n BETWEEN 1 AND 4) AS pending_rows,
           count(*) FILTER (WHERE t.n >= 5) AS dead_rows
    FROM stored s LEFT JOIN tries t ON t.origin_stream = s.stream AND t.origin_id = s.entry_id
    GROUP BY s.pipeline, s.shard
)
SELECT g.pipeline, g.shard,
       coalesce(c.stored_rows, 0) AS stored_rows,
       coalesce(c.pending_rows, 0) AS pending_rows,
       coalesce(c.dead_rows, 0) AS dead_rows
FROM grid g LEFT JOIN counts c ON c.pipeline = g.pipeline AND c.shard = g.shard
