WITH steps AS (
    SELECT model_id, class_no, probability, lag(class_no) OVER by_age AS old_class,
        lag(probability) OVER by_age AS old_probability
    FROM {posts | latest | split | scored}
    WHERE text IS NOT NULL
    WINDOW by_age AS (PARTITION BY id ORDER BY model_id)
)
SELECT model_id, old_class, count(*) AS post_count,
    count(*) FILTER (class_no <> old_class) AS changed,
    avg(list_sum([abs(probability[i] - old_probability[i]) FOR i IN range(1, 5)]) / 2) AS mean_shift
FROM steps
WHERE old_class IS NOT NULL
GROUP BY ALL
