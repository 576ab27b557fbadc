WITH RECURSIVE alerts AS (
    SELECT *, epoch_us(created_at) AS micros FROM {index_docs | on_map} WHERE created_at IS NOT NULL
),
links AS (
    SELECT a.doc_no AS source, b.doc_no AS target
    FROM alerts AS a
    JOIN alerts AS b ON b.micros BETWEEN a.micros - 1800000000 AND a.micros + 1800000000
    WHERE a.prediction = b.prediction AND 2 * 6371000 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
    ))) <= 300
),
reached AS (
    SELECT source AS doc_no, source AS origin FROM links GROUP BY source HAVING source = min(target)
    UNION
    SELECT target, origin FROM reached JOIN links ON source = doc_no WHERE target > origin
),
numbered AS (SELECT doc_no, min(origin) AS incident_no FROM reached GROUP BY doc_no)
SELECT doc_no, incident_no, count(*) OVER incident AS incident_docs,
    timezone('UTC', min(created_at) OVER incident) AS started_at,
    timezone('UTC', max(created_at) OVER incident) AS ended_at
FROM alerts JOIN numbered USING (doc_no)
WINDOW incident AS (PARTITION BY incident_no)
