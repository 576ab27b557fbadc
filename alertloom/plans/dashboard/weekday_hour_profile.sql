SELECT prediction, isodow(timezone('America/New_York', created_at))::INT AS weekday_no,
    hour(timezone('America/New_York', created_at))::INT AS hour_no, count(*) AS docs,
    docs / sum(count(*)) OVER (PARTITION BY prediction) AS class_share
FROM index_docs
WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3
