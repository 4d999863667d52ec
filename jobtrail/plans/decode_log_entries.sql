-- Typed logs records from the logs streams, with reasons for missing or invalid payloads.
WITH raw AS (
    SELECT seq, entry_id, ingest_ts, data,
           CASE WHEN data IS NOT NULL THEN TRY(decode(data)) END AS txt
    FROM stream_entries
    WHERE starts_with(stream, 'logs:')
),
parsed AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS js
    FROM raw
),
judged AS (
    SELECT *, CASE WHEN data IS NULL THEN 'missing data field'
                   WHEN js IS NULL OR NOT ((json_type(js, '$.event_id') IS NULL OR coalesce(json_type(js, '$.event_id') = 'VARCHAR', false)) AND coalesce(json_type(js, '$.job_id') = 'VARCHAR', false) AND coalesce((json_type(js, '$.job_type') = 'VARCHAR' AND (js ->> '$.job_type') IN ('copy', 'plugin', 'upload', 'delete')), false) AND (json_type(js, '$.container_name') IS NULL OR coalesce(json_type(js, '$.container_name') = 'VARCHAR', false)) AND (json_type(js, '$.line') IS NULL OR coalesce(json_type(js, '$.line') = 'VARCHAR', false)) AND (json_type(js, '$.stream') IS NULL OR coalesce(json_type(js, '$.stream') = 'VARCHAR', false)) AND (json_type(js, '$.eos') IS NULL OR coalesce(json_type(js, '$.eos') = 'BOOLEAN', false)) AND (json_type(js, '$.timestamp') IS NULL OR coalesce(CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' AND regexp_full_match((js ->> '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2})?(\.[0-9]+)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST((js ->> '$.timestamp') AS TIMESTAMPTZ) END IS NOT NULL, false))) THEN 'invalid payload' END AS reason
    FROM parsed
)
SELECT seq, entry_id, reason,
       CASE WHEN reason IS NULL THEN coalesce((js ->> '$.event_id'), '') END AS "event_id",
       CASE WHEN reason IS NULL THEN (js ->> '$.job_id') END AS "job_id",
       CASE WHEN reason IS NULL THEN (js ->> '$.job_type') END AS "job_type",
       CASE WHEN reason IS NULL THEN coalesce((js ->> '$.container_name'), '') END AS "container_name",
       CASE WHEN reason IS NULL THEN coalesce((js ->> '$.line'), '') END AS "line",
       CASE WHEN reason IS NULL THEN coalesce((js ->> '$.stream'), 'stdout') END AS "stream",
       CASE WHEN reason IS NULL THEN coalesce(TRY_CAST((js ->> '$.eos') AS BOOLEAN), false) END AS "eos",
       CASE WHEN reason IS NULL THEN coalesce(CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' AND regexp_full_match((js ->> '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2})?(\.[0-9]+)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST((js ->> '$.timestamp') AS TIMESTAMPTZ) END, ingest_ts) END AS "timestamp"
FROM judged
