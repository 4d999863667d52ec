-- Typed workflow records from the workflow streams, with reasons for missing or invalid payloads.
WITH raw AS (
    SELECT seq, entry_id, ingest_ts, data,
           CASE WHEN data IS NOT NULL THEN TRY(decode(data)) END AS txt
    FROM stream_entries
    WHERE starts_with(stream, 'workflow:')
),
parsed AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS js
    FROM raw
),
judged AS (
    SELECT *, CASE WHEN data IS NULL THEN 'missing data field'
                   WHEN js IS NULL OR NOT ((json_type(js, '$.event_id') IS NULL OR coalesce(json_type(js, '$.event_id') = 'VARCHAR', false)) AND coalesce(json_type(js, '$.job_id') = 'VARCHAR', false) AND coalesce(json_type(js, '$.current_step') = 'VARCHAR', false) AND coalesce(json_type(js, '$.current_step_status') = 'VARCHAR', false) AND coalesce(json_type(js, '$.workflow_status') = 'VARCHAR', false) AND (json_type(js, '$.error') IS NULL OR coalesce(json_type(js, '$.error') IN ('VARCHAR', 'NULL'), false)) AND (json_type(js, '$.timestamp') IS NULL OR coalesce(CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' AND regexp_full_match((js ->> '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2})?(\.[0-9]+)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST((js ->> '$.timestamp') AS TIMESTAMPTZ) END IS NOT NULL, false))) THEN 'invalid payload' END AS reason
    FROM parsed
)
SELECT seq, entry_id, reason,
       CASE WHEN reason IS NULL THEN coalesce((js ->> '$.event_id'), '') END AS "event_id",
       CASE WHEN reason IS NULL THEN (js ->> '$.job_id') END AS "job_id",
       CASE WHEN reason IS NULL THEN (js ->> '$.current_step') END AS "current_step",
       CASE WHEN reason IS NULL THEN (js ->> '$.current_step_status') END AS "current_step_status",
       CASE WHEN reason IS NULL THEN (js ->> '$.workflow_status') END AS "workflow_status",
       CASE WHEN reason IS NULL THEN CASE WHEN json_type(js, '$.error') = 'VARCHAR' THEN (js ->> '$.error') END END AS "error",
       CASE WHEN reason IS NULL THEN coalesce(CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' AND regexp_full_match((js ->> '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2})?(\.[0-9]+)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST((js ->> '$.timestamp') AS TIMESTAMPTZ) END, ingest_ts) END AS "timestamp"
FROM judged
