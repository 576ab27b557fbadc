-- Gazetteer entries with their normalized `name` and their `preference`, lowest first.
SELECT *, trim(regexp_replace(lower(place_name), '[\s\x0B]+', ' ', 'g'), ' ') AS name,
    row_number() OVER (ORDER BY importance DESC NULLS LAST, place_id) AS preference
FROM input
WHERE name <> ''
