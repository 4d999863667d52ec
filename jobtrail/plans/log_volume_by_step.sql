-- Lines, bytes and time span of every step's stored log, and whether it was closed.
SELECT job_id, job_type,
       count(*) FILTER (WHERE NOT eos) AS lines,
       sum(octet_length(encode(line))) FILTER (WHERE NOT eos) AS bytes,
       min("timestamp") FILTER (WHERE NOT eos) AS first_ts,
       max("timestamp") FILTER (WHERE NOT eos) AS last_ts,
       bool_or(eos) AS has_eos
FROM log_events
GROUP BY job_id, job_type
HAVING count(*) FILTER (WHERE NOT eos) > 0
