SELECT sent_at::DATE AS sent_day, sentiment, count(*) AS pair_count,
    count(*) FILTER (class_no = sentiment) AS correct, correct / pair_count AS accuracy
FROM {bus_records | messages | split | classified} JOIN training_set USING (id)
WHERE sentiment BETWEEN 0 AND 3
GROUP BY 1, 2
