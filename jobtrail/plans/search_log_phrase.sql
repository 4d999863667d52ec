-- Stored lines containing the tokens 'header request' consecutively.
SELECT seq, job_id, "timestamp", line
FROM log_events
WHERE NOT eos AND position(' header request ' IN ' ' || array_to_string(list_filter(regexp_split_to_array(lower(line), '[^\p{L}\p{N}]+'), lambda t: t <> ''), ' ') || ' ') > 0
