SELECT bucket_no, count(DISTINCT columnid) AS doc_freq,
    ln(((SELECT count(tweet) FROM training_set) + 1) / (doc_freq + 1)) AS idf
FROM {training_set | tokenized | term_uses | hashed}
GROUP BY bucket_no
