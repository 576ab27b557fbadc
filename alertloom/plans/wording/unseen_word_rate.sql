WITH known AS (SELECT DISTINCT unnest(words) AS word FROM {training_set | usable | tokenized}),
documents AS (SELECT * FROM {index_docs | tokenized} WHERE created_at IS NOT NULL),
unseen AS (
    SELECT doc_no, count(*) AS uses
    FROM (SELECT doc_no, unnest(words) AS word FROM documents) ANTI JOIN known USING (word)
    GROUP BY doc_no
)
SELECT timezone('UTC', created_at)::DATE AS created_day, count(*) AS docs,
    sum(len(words))::BIGINT AS word_count, coalesce(sum(uses), 0)::BIGINT AS unseen_count,
    unseen_count / nullif(word_count, 0) AS unseen_share
FROM documents LEFT JOIN unseen USING (doc_no)
GROUP BY created_day
