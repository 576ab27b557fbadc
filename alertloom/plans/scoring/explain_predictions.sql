WITH documents AS (SELECT * FROM {index_docs | classified}),
best AS (
    SELECT doc_no, term,
        count(*) * any_value(idf)
            * any_value([weight_0, weight_1, weight_2, weight_3][class_no + 1]) AS contribution
    FROM {documents | tokenized | term_uses | hashed} JOIN model_weights USING (model_id, bucket_no)
    GROUP BY doc_no, term
    HAVING contribution > 0
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY contribution DESC, term) = 1
)
SELECT doc_no, class_name AS prediction, term AS top_term, contribution
FROM documents LEFT JOIN best USING (doc_no)
