-- Rows that arrived after an earlier-arriving row of the same step with a newer time.
SELECT seq, job_id, job_type, status, "timestamp",
       (epoch_us(newest_before) - epoch_us("timestamp")) / 1000000.0 AS lag_seconds
FROM (
    SELECT *, max("timestamp") OVER (
        PARTITION BY job_id, job_type ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM status_events
    WHERE NOT starts_with(status, 'confirmed_')
) w
WHERE newest_before > "timestamp"
