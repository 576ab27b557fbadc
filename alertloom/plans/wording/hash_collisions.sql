SELECT bucket_no, list(DISTINCT term ORDER BY term) AS terms, count(*) AS occurrences
FROM {training_set | tokenized | term_uses | hashed}
GROUP BY bucket_no
HAVING count(DISTINCT term) > 1
