WITH labelled AS (SELECT * FROM {training_set | usable}),
uses AS (SELECT columnid, sentiment, unnest(words) AS word FROM {labelled | tokenized}),
spread AS (SELECT word, count(DISTINCT columnid) AS doc_freq FROM uses GROUP BY word),
scores AS (
    SELECT sentiment, word, count(*) AS occurrences,
        occurrences * ln(((SELECT count(*) FROM labelled) + 1) / (doc_freq + 1)) AS score
    FROM uses JOIN spread USING (word)
    GROUP BY sentiment, word, doc_freq
)
SELECT sentiment,
    (row_number() OVER (PARTITION BY sentiment ORDER BY score DESC, word))::INT AS rank_no,
    word, occurrences, score
FROM scores
QUALIFY rank_no <= 20
