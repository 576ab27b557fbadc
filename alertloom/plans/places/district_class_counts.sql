WITH edges AS (
    SELECT district_id, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b FROM districts
),
inside AS (
    SELECT district_id, doc_no, id, prediction
    FROM {index_docs | on_map} AS point
    JOIN edges ON point.lat >= least(a.lat, b.lat) AND point.lat < greatest(a.lat, b.lat)
    WHERE point.lng < a.lng + (b.lng - a.lng) * (point.lat - a.lat) / (b.lat - a.lat)
    GROUP BY district_id, doc_no, id, prediction
    HAVING count(*) % 2 = 1
),
panels AS (
    SELECT *, unnest(['fires', 'robbery', 'accident', 'crime']) AS prediction FROM districts
)
SELECT district_id, prediction, district_name, count(doc_no) AS docs, count(DISTINCT id) AS alerts
FROM panels LEFT JOIN inside USING (district_id, prediction)
GROUP BY ALL
