SELECT columnid, bucket_no, count(*)::INT AS term_count
FROM {training_set | tokenized | term_uses | hashed}
GROUP BY ALL
