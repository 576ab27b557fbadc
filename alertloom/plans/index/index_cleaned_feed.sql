SELECT partition_no, offset_no, id, posted AS created_at, lat, lng, tweet, geo,
    class_name AS prediction
FROM {feed_records | messages | preprocessed | timed | split | geocoded | classified}
