SELECT date_trunc('hour', timezone('UTC', polled_at)) AS hour_start,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status = 429 THEN 'rate_limited'
        WHEN http_status <> 200 THEN 'error'
        WHEN answer IS NULL THEN 'bad_body'
        WHEN len(items) = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome,
    count(*) AS response_count, count(DISTINCT search_query) AS query_count,
    sum(len(items))::BIGINT AS item_count
FROM {search_responses | answered}
GROUP BY ALL
