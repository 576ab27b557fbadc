SELECT name AS place, count(DISTINCT id) AS post_count, count(DISTINCT author) AS author_count,
    timezone('UTC', max(fetched_at)) AS last_fetched_at
FROM {posts | split | geocoded}
WHERE name <> '' AND NOT located
GROUP BY name
