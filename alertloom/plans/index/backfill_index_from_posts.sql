SELECT id, posted AS created_at, lat, lng, tweet, geo, class_name AS prediction,
    posted::DATE AS created_day
FROM {posts | latest | judged | cleaned | timed | split | geocoded | classified}
WHERE posted IS NOT NULL
