-- Steps still notStarted/started at least an hour after their last update (as of 2026-03-30).
WITH current_rows AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY job_id, job_type ORDER BY "timestamp" DESC, seq ASC) AS rn
        FROM status_events
        WHERE NOT starts_with(status, 'confirmed_')
          AND ingest_ts <= TIMESTAMPTZ '2026-03-30 00:00:00+00'
    ) ranked
    WHERE rn = 1
)
SELECT job_id, job_type, status, "timestamp" AS updated_at,
       (epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us("timestamp")) / 1000000.0 AS idle_seconds
FROM current_rows
WHERE status IN ('notStarted', 'started')
  AND (epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us("timestamp")) / 1000000.0 >= 3600
