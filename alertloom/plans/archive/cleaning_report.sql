SELECT coalesce(author, '') AS author, outcome, count(*) AS row_count,
    count(DISTINCT id) AS post_count
FROM {posts | judged}
GROUP BY 1, 2
