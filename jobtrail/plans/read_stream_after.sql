-- Every entry of the status shards (from the start).
SELECT seq, ingest_ts, stream, entry_id, data
FROM stream_entries
WHERE regexp_full_match(stream, 'status:[0-9]+')
