WITH points AS (SELECT * FROM {index_docs | on_map}),
nearest AS (
    SELECT doc_no, place_id, place_name,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(b.lat - a.lat) / 2) ^ 2
                + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
        ))) AS meters
    FROM points AS a JOIN gazetteer AS b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
    WHERE meters <= 500
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY meters, place_id) = 1
)
SELECT doc_no, place_id, place_name, meters FROM points LEFT JOIN nearest USING (doc_no)
