-- Per stream kind and arrival day: rows, first arrivals of ids, repeats.
WITH rows_ AS (
    SELECT 'status' AS kind, event_id, seq, CAST(timezone('UTC', ingest_ts) AS DATE) AS day
    FROM status_events WHERE event_id <> ''
    UNION ALL
    SELECT 'logs', event_id, seq, CAST(timezone('UTC', ingest_ts) AS DATE)
    FROM log_events WHERE event_id <> ''
),
totals AS (SELECT kind, day, count(*) AS rows FROM rows_ GROUP BY kind, day),
firsts AS (
    SELECT kind, day, count(*) AS ids
    FROM (SELECT kind, event_id, arg_min(day, seq) AS day FROM rows_ GROUP BY kind, event_id) f
    GROUP BY kind, day
)
SELECT t.kind, t.day, t.rows, coalesce(f.ids, 0) AS ids, t.rows - coalesce(f.ids, 0) AS repeats
FROM totals t LEFT JOIN firsts f ON f.kind = t.kind AND f.day = t.day
