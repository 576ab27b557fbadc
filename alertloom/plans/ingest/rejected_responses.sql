SELECT response_id, timezone('UTC', polled_at) AS polled_at, search_query, http_status, body,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status = 429 THEN 'rate_limited'
        WHEN http_status <> 200 THEN 'error'
        ELSE 'bad_body'
    END AS reason
FROM {search_responses | answered}
WHERE answer IS NULL
