-- Request bounds and fetch times as UTC ISO text with milliseconds and Z.
SELECT payload_id,
       strftime(chunk_from AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS chunk_from_text,
       strftime(chunk_to AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS chunk_to_text,
       strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS fetched_at_text
FROM reading_payloads
