-- Stored lines whose tokens include both 'error' and 'request'.
SELECT seq, job_id, job_type, "timestamp", line
FROM log_events
WHERE NOT eos AND list_has_all(list_transform(regexp_split_to_array(line, '[^\p{L}\p{Nd}]+'), lambda t: lower(t)), ['error', 'request'])
