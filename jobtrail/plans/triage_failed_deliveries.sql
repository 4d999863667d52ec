-- Failed entries labelled wait / dead / retry as of 2026-03-30 (30 s idle, 5 attempts).
WITH per_entry AS (
    SELECT origin_stream, origin_id, count(DISTINCT attempted_at) AS attempts,
           max(attempted_at) AS last_attempt, arg_max_null(data, {'t': attempted_at, 'present': data IS NOT NULL}) AS data
    FROM delivery_attempts
    GROUP BY origin_stream, origin_id
),
labelled AS (
    SELECT *, CASE
        WHEN (epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(last_attempt)) / 1000000.0 < 30 THEN 'wait'
        WHEN attempts >= 5 THEN 'dead'
        ELSE 'retry' END AS state
    FROM per_entry
)
SELECT origin_stream, origin_id, attempts, last_attempt, state,
       CASE WHEN state = 'dead' THEN 'max_deliveries_exceeded' END AS reason, data
FROM labelled
