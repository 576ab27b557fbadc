WITH unplaced AS (
    SELECT id, ' ' || regexp_replace(lower(text), '[\s\x0B]+', ' ', 'g') || ' ' AS padded
    FROM {posts | latest | split | geocoded}
    WHERE NOT located
),
known AS (SELECT *, ' ' || name || ' ' AS padded FROM {gazetteer | named})
SELECT id, place_id, lat, lng
FROM unplaced JOIN known ON contains(unplaced.padded, known.padded)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY length(name) DESC, preference) = 1
