-- Typed status records from the status streams, with reasons for missing or invalid payloads.
WITH raw AS (
    SELECT seq, entry_id, ingest_ts, data,
           CASE WHEN data IS NOT NULL THEN TRY(decode(data)) END AS txt
    FROM stream_entries
    WHERE starts_with(stream, 'status:')
),
parsed AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS js
    FROM raw
),
judged AS (
    SELECT *, CASE WHEN data IS NULL THEN 'missing data field'
                   WHEN js IS NULL OR NOT ((json_type(js, '$.event_id') IS NULL OR coalesce(json_type(js, '$.event_id') = 'VARCHAR', false)) AND coalesce(json_type(js, '$.job_id') = 'VARCHAR', false) AND coalesce((json_type(js, '$.job_type') = 'VARCHAR' AND (js ->> '$.job_type') IN ('copy', 'plugin', 'upload', 'delete')), false) AND coalesce((json_type(js, '$.status') = 'VARCHAR' AND (js ->> '$.status') IN ('notStarted', 'started', 'finishedSuccessfully', 'finishedWithError', 'undefined', 'confirmed_finishedSuccessfully', 'confirmed_finishedWithError', 'confirmed_undefined')), false) AND (json_type(js, '$.previous_status') IS NULL OR coalesce((json_type(js, '$.previous_status') = 'NULL' OR (json_type(js, '$.previous_status') = 'VARCHAR' AND (js ->> '$.previous_status') IN ('notStarted', 'started', 'finishedSuccessfully', 'finishedWithError', 'undefined', 'confirmed_finishedSuccessfully', 'confirmed_finishedWithError', 'confirmed_undefined'))), false)) AND (json_type(js, '$.image') IS NULL OR coalesce(json_type(js, '$.image') = 'VARCHAR', false)) AND (json_type(js, '$.cmd') IS NULL OR coalesce(json_type(js, '$.cmd') = 'VARCHAR', false)) AND (json_type(js, '$.message') IS NULL OR coalesce(json_type(js, '$.message') = 'VARCHAR', false)) AND (json_type(js, '$.exit_code') IS NULL OR coalesce((json_type(js, '$.exit_code') = 'NULL' OR CASE WHEN json_type(js, '$.exit_code') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((js ->> '$.exit_code') AS INTEGER) WHEN json_type(js, '$.exit_code') = 'DOUBLE' AND TRY_CAST((js ->> '$.exit_code') AS DOUBLE) = floor(TRY_CAST((js ->> '$.exit_code') AS DOUBLE)) THEN TRY_CAST(TRY_CAST((js ->> '$.exit_code') AS DOUBLE) AS INTEGER) WHEN json_type(js, '$.exit_code') = 'VARCHAR' AND regexp_full_match((js ->> '$.exit_code'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim((js ->> '$.exit_code')) AS INTEGER) END IS NOT NULL), false)) AND (json_type(js, '$.timestamp') IS NULL OR coalesce(CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' AND regexp_full_match((js ->> '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2})?(\.[0-9]+)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST((js ->> '$.timestamp') AS TIMESTAMPTZ) END IS NOT NULL, false)) AND (json_type(js, '$.source') IS NULL OR coalesce(json_type(js, '$.source') = 'VARCHAR', false))) THEN 'invalid payload' END AS reason
    FROM parsed
)
SELECT seq, entry_id, reason,
       CASE WHEN reason IS NULL THEN coalesce((js ->> '$.event_id'), '') END AS "event_id",
       CASE WHEN reason IS NULL THEN (js ->> '$.job_id') END AS "job_id",
       CASE WHEN reason IS NULL THEN (js ->> '$.job_type') END AS "job_type",
       CASE WHEN reason IS NULL THEN (js ->> '$.status') END AS "status",
       CASE WHEN reason IS NULL THEN CASE WHEN json_type(js, '$.previous_status') = 'VARCHAR' THEN (js ->> '$.previous_status') END END AS "previous_status",
       CASE WHEN reason IS NULL THEN coalesce((js ->> '$.image'), '') END AS "image",
       CASE WHEN reason IS NULL THEN coalesce((js ->> '$.cmd'), '') END AS "cmd",
       CASE WHEN reason IS NULL THEN coalesce((js ->> '$.message'), '') END AS "message",
       CASE WHEN reason IS NULL THEN CASE WHEN json_type(js, '$.exit_code') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((js ->> '$.exit_code') AS INTEGER) WHEN json_type(js, '$.exit_code') = 'DOUBLE' AND TRY_CAST((js ->> '$.exit_code') AS DOUBLE) = floor(TRY_CAST((js ->> '$.exit_code') AS DOUBLE)) THEN TRY_CAST(TRY_CAST((js ->> '$.exit_code') AS DOUBLE) AS INTEGER) WHEN json_type(js, '$.exit_code') = 'VARCHAR' AND regexp_full_match((js ->> '$.exit_code'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim((js ->> '$.exit_code')) AS INTEGER) END END AS "exit_code",
       CASE WHEN reason IS NULL THEN coalesce(CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' AND regexp_full_match((js ->> '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2})?(\.[0-9]+)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST((js ->> '$.timestamp') AS TIMESTAMPTZ) END, ingest_ts) END AS "timestamp",
       CASE WHEN reason IS NULL THEN coalesce((js ->> '$.source'), 'docker') END AS "source"
FROM judged
