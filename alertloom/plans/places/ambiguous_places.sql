WITH entries AS (SELECT * FROM {gazetteer | named}),
chosen AS (SELECT * FROM entries QUALIFY preference = min(preference) OVER (PARTITION BY name)),
rivals AS (
    SELECT name, a.place_id, a.importance IS NOT DISTINCT FROM b.importance AS tied,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(b.lat - a.lat) / 2) ^ 2
                + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
        ))) AS meters
    FROM chosen AS a JOIN entries AS b USING (name)
    WHERE meters > 500
),
uses AS (SELECT name, count(DISTINCT id) AS post_count FROM {posts | split} GROUP BY name)
SELECT name AS place, place_id, count(*) AS rivals, max(meters) AS farthest_meters,
    bool_or(tied) AS tied, post_count
FROM rivals JOIN uses USING (name)
GROUP BY name, place_id, post_count
