WITH verdicts AS (
    SELECT list_max(probability) AS confidence, class_no = sentiment AS is_right
    FROM {training_set | usable | classified}
)
SELECT (least(floor(confidence * 10), 9) * 10)::INT AS from_percent, count(*) AS row_count,
    avg(confidence) AS mean_confidence, avg(is_right::INT) AS accuracy
FROM verdicts
GROUP BY ALL
