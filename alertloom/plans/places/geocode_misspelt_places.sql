-- DuckDB's edit distance counts bytes, so each other letter is first given a one-byte stand-in:
-- a capital, which no normalized text has, for those in the gazetteer, and 'Z' for the rest.
WITH known AS (SELECT * FROM {gazetteer | named}),
unknown AS (SELECT DISTINCT name FROM {posts | split | geocoded} WHERE name <> '' AND NOT located),
alphabet AS (
    SELECT coalesce(string_agg(letter, '' ORDER BY letter), '') AS letters
    FROM (SELECT DISTINCT unnest(regexp_extract_all(name, '[^\x00-\x7F]')) AS letter FROM known)
),
plain AS (
    SELECT name,
        translate(name, letters, 'ABCDEFGHIJKLMNOPQRSTUVWXY')
            .regexp_replace('[^\x00-\x7F]', 'Z', 'g') AS spelling
    FROM (SELECT name FROM known UNION SELECT name FROM unknown), alphabet
),
candidates AS (
    -- Two edits leave one third of a name whole.
    SELECT a.name, b.place_id, b.lat, b.lng, b.preference,
        CASE
            WHEN abs(len(a.spelling) - len(b.spelling)) > 2 THEN NULL
            WHEN contains(a.spelling, b.head) OR contains(a.spelling, b.middle)
                OR contains(a.spelling, b.tail) THEN levenshtein(a.spelling, b.spelling)::INT
        END AS edits
    FROM (SELECT * FROM unknown JOIN plain USING (name)) AS a,
        (
            SELECT *, len(spelling) // 3 AS third, left(spelling, third) AS head,
                substr(spelling, third + 1, third) AS middle, right(spelling, third) AS tail
            FROM known JOIN plain USING (name)
        ) AS b
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY a.name ORDER BY edits, b.preference) = 1
)
SELECT name AS place, edits, place_id, coalesce(lat, 0) AS lat, coalesce(lng, 0) AS lng
FROM unknown LEFT JOIN candidates USING (name)
