WITH classes AS (
    SELECT unnest([0, 1, 2, 3]) AS number, unnest(['fires', 'robbery', 'accident', 'crime']) AS name
),
cells AS (
    SELECT a.number AS sentiment, b.number AS class_no, a.name AS label_name, b.name AS prediction
    FROM classes AS a, classes AS b
)
SELECT sentiment, class_no, label_name, prediction, count(columnid) AS row_count,
    row_count / nullif(sum(count(columnid)) OVER (PARTITION BY sentiment), 0) AS label_share
FROM cells LEFT JOIN {training_set | usable | classified} USING (sentiment, class_no)
GROUP BY sentiment, class_no, label_name, prediction
