-- Each stream trimmed to its newest entries by pipeline limit.
SELECT seq, ingest_ts, stream, entry_id, data
FROM (
    SELECT *, row_number() OVER (PARTITION BY stream ORDER BY seq DESC) AS r,
           CASE split_part(stream, ':', 1)
               WHEN 'status' THEN 1000000 WHEN 'logs' THEN 5000000 WHEN 'workflow' THEN 100000 END AS lim
    FROM stream_entries
) t
WHERE lim IS NULL OR r <= lim
