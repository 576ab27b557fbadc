-- Search responses with `answer`, the body of a good one, and `items`, the posts in it.
WITH answers AS (
    SELECT *, CASE
        WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body
    END AS answer
    FROM input
)
SELECT *, coalesce(json_extract(answer, '$.data[*]'), []) AS items FROM answers
