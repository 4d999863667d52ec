-- Shard of every status event: first 8 bytes of MD5(job_id), unsigned, modulo 8.
SELECT seq, job_id,
       CAST((('0x' || substr(md5(job_id), 1, 16))::UBIGINT % 8) AS INTEGER) AS shard
FROM status_events
