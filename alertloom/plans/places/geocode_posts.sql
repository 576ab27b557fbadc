SELECT id, timezone('UTC', fetched_at) AS fetched_at, place, located, place_id, lat, lng, geo
FROM {posts | split | geocoded}
