SELECT id, timezone('UTC', fetched_at) AS fetched_at, line_count, place, tweet AS message
FROM {posts | split}
