-- Steps with more than 300 s between neighbouring log times, up to their latest end marker.
WITH marked AS (
    SELECT job_id, job_type, "timestamp" AS t,
           max("timestamp") FILTER (WHERE eos) OVER (PARTITION BY job_id, job_type) AS marker
    FROM log_events
    WHERE "timestamp" IS NOT NULL
),
pairs AS (
    SELECT *, lag(t) OVER (PARTITION BY job_id, job_type ORDER BY t) AS before
    FROM marked
    WHERE marker IS NULL OR t <= marker
),
gaps AS (
    SELECT *, epoch_us(t) - epoch_us(before) AS silence,
           row_number() OVER (PARTITION BY job_id, job_type ORDER BY epoch_us(t) - epoch_us(before) DESC, t) AS r
    FROM pairs
    WHERE epoch_us(t) - epoch_us(before) > 300000000
)
SELECT job_id, job_type, count(*) AS gaps, max(silence) / 1000000.0 AS longest_seconds,
       max(before) FILTER (WHERE r = 1) AS gap_start, max(t) FILTER (WHERE r = 1) AS gap_end,
       bool_or(marker IS NOT NULL) AS ended
FROM gaps
GROUP BY job_id, job_type
