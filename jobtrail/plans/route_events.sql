-- Every (open subscription, matching status or log event) pair.
WITH subs AS (
    SELECT DISTINCT subscriber_id, job_id, opened_at, closed_at, kind
    FROM (
        SELECT subscriber_id, job_id, opened_at, closed_at, unnest(kinds) AS k
        FROM subscriptions
        WHERE job_id <> '' AND kinds IS NOT NULL
    ) x,
    (VALUES ('status'), ('logs')) v(kind)
    WHERE k = kind OR k = 'all'
),
events AS (
    SELECT 'status' AS kind, seq, job_id, event_id, ingest_ts FROM status_events
    UNION ALL
    SELECT 'logs', seq, job_id, event_id, ingest_ts FROM log_events
)
SELECT s.subscriber_id, e.kind, e.seq, e.job_id, e.event_id
FROM subs s
JOIN events e ON e.job_id = s.job_id AND e.kind = s.kind
WHERE e.ingest_ts >= s.opened_at AND (s.closed_at IS NULL OR e.ingest_ts < s.closed_at)
