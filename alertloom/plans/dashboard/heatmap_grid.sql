WITH cells AS (
    SELECT *, floor(lat * 100)::INT AS cell_y, floor(lng * 100)::INT AS cell_x,
        count(*) OVER (PARTITION BY cell_y, cell_x, prediction) AS class_docs
    FROM {index_docs | on_map}
)
SELECT cell_y, cell_x, count(*) AS docs, count(DISTINCT id) AS alerts, avg(lat) AS center_lat,
    avg(lng) AS center_lng, first(prediction ORDER BY class_docs DESC, prediction) AS top_class
FROM cells
GROUP BY ALL
