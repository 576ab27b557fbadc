-- Each document once with the `search_id` of every saved search that it meets.
WITH documents AS (SELECT *, regexp_extract_all(lower(tweet), '[\pL\pN]+') AS words FROM input),
searches AS (
    SELECT *, regexp_extract_all(lower(coalesce(phrase, '')), '[\pL\pN]+') AS wanted
    FROM saved_searches
)
SELECT search_id, documents.*
FROM searches JOIN documents ON list_has_all(words, wanted)
    AND (class_name IS NULL OR prediction = class_name)
    AND (min_lat IS NULL OR lat >= min_lat) AND (max_lat IS NULL OR lat <= max_lat)
    AND (min_lng IS NULL OR lng >= min_lng) AND (max_lng IS NULL OR lng <= max_lng)
    AND (from_time IS NULL OR created_at >= from_time) AND (to_time IS NULL OR created_at < to_time)
