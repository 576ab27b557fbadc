SELECT id, author, created_at, timezone('UTC', fetched_at) AS fetched_at, text AS clean_text
FROM {posts | judged | cleaned}
