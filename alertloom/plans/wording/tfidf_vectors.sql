WITH entries AS (
    SELECT columnid, bucket_no, count(*) * ln(
        ((SELECT count(tweet) FROM training_set) + 1) / (count(*) OVER (PARTITION BY bucket_no) + 1)
    ) AS weight
    FROM {training_set | tokenized | term_uses | hashed}
    GROUP BY columnid, bucket_no
),
vectors AS (
    SELECT columnid, list(bucket_no ORDER BY bucket_no) AS buckets,
        list(weight ORDER BY bucket_no) AS weights
    FROM entries
    GROUP BY columnid
)
SELECT columnid, coalesce(buckets, []) AS buckets, coalesce(weights, []) AS weights
FROM training_set LEFT JOIN vectors USING (columnid)
WHERE tweet IS NOT NULL
