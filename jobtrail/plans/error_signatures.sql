-- Logged errors that differ only in numbers, with the events and jobs they hit.
WITH errors AS (
    SELECT job_id, line, "timestamp",
           CASE WHEN event_id <> '' THEN event_id ELSE substr(sha256(
               job_id || ':' || job_type || ':' || container_name || ':' || stream || ':' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S')
               || CASE WHEN epoch_us("timestamp") % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') END
               || '+00:00' || ':' || line), 1, 24) END AS event_id
    FROM log_events
    WHERE NOT eos AND CASE
        WHEN regexp_matches(line, '(?i)\[(ERROR|CRITICAL|FATAL)\]') THEN true
        WHEN regexp_matches(line, '(?i)\[(WARN|WARNING)\]') THEN false
        WHEN regexp_matches(line, '^Traceback \(most recent call last\):') THEN true
        WHEN regexp_matches(line, '^[A-Z][A-Za-z0-9_]*(?:Error|Exception):') THEN true
        WHEN regexp_matches(line, '^[A-Z][A-Za-z0-9_]*Warning:') THEN false
        ELSE regexp_matches(line, '^[\t\n\x0B\f\r \x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]*(ERROR|CRITICAL|FATAL)([\t\n\x0B\f\r \x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]|:)')
        END
)
SELECT regexp_replace(trim(line, ' ' || chr(9)), '[0-9]+', '#', 'g') AS signature,
       count(DISTINCT event_id) AS events, count(DISTINCT job_id) AS jobs, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM errors
GROUP BY signature
