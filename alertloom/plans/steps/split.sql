-- Adds a text's `line_count`, `place`, normalized place (`name`) and message (`tweet`).
WITH pieces AS (SELECT *, string_split(coalesce(text, ''), chr(10)) AS lines FROM input)
SELECT * EXCLUDE (lines),
    len([line FOR line IN lines IF line <> ''])::INT AS line_count,
    CASE WHEN line_count >= 2 THEN lines[1] ELSE '' END AS place,
    CASE WHEN line_count >= 2 THEN lines[2] ELSE coalesce(text, '') END AS tweet,
    trim(regexp_replace(lower(place), '[\s\x0B]+', ' ', 'g'), ' ') AS name
FROM pieces
