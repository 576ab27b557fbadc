SELECT id, author, timezone('UTC', fetched_at) AS fetched_at, text
FROM posts
WHERE NOT text.regexp_replace('(http://|https://|www\.)[^\s\x0B]+', '', 'g')
    .regexp_matches('[@#]\w')
