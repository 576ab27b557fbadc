-- Bus records with their status and message fields.
WITH texts AS (SELECT *, try(decode(payload)) AS body FROM input),
objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS message
    FROM texts
)
SELECT partition_no, offset_no, timezone('UTC', sent_at) AS sent_at,
    try(decode(record_key)) AS key_text,
    CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN message IS NULL THEN 'bad_json'
        WHEN (message ->> 'text') IS NULL THEN 'no_text'
        ELSE 'ok'
    END AS status,
    message ->> 'id' AS id, message ->> 'created_at' AS created_at, message ->> 'text' AS text
FROM objects
