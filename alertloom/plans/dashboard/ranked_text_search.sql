WITH documents AS (
    SELECT doc_no, regexp_extract_all(lower(tweet), '[\pL\pN]+') AS words,
        count(*) OVER () AS size, len(words) / avg(len(words)) OVER () AS relative_length
    FROM index_docs
),
postings AS (
    SELECT *, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM (SELECT doc_no, size, relative_length, unnest(words) AS word FROM documents)
    GROUP BY doc_no, size, relative_length, word
),
asked AS (
    SELECT DISTINCT search_id, unnest(regexp_extract_all(lower(phrase), '[\pL\pN]+')) AS word
    FROM saved_searches
),
scores AS (
    SELECT search_id, doc_no, sum(
        ln(1 + (size - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))
    ) AS score
    FROM asked JOIN postings USING (word)
    GROUP BY ALL
)
SELECT search_id, (row_number() OVER best_first)::INT AS rank_no, doc_no, score
FROM scores
WINDOW best_first AS (PARTITION BY search_id ORDER BY round(score, 9) DESC, doc_no)
QUALIFY rank_no <= 10
