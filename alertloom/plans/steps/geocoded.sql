-- Adds the gazetteer entry of `name`, with the point (0, 0) if there is none.
WITH best AS (
    SELECT * FROM {gazetteer | named} QUALIFY preference = min(preference) OVER (PARTITION BY name)
)
SELECT input.*, best.place_id IS NOT NULL AS located, best.place_id, best.place_name,
    coalesce(best.lat, 0) AS lat, coalesce(best.lng, 0) AS lng,
    [coalesce(best.lng, 0)::FLOAT, coalesce(best.lat, 0)::FLOAT] AS geo
FROM input LEFT JOIN best ON input.name = best.name
