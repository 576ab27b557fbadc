SELECT id, timezone('UTC', fetched_at) AS fetched_at, created_at, posted AS created_ts
FROM {posts | timed}
