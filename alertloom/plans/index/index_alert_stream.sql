SELECT partition_no, offset_no, id, posted AS created_at, lat, lng, tweet, geo,
    class_name AS prediction
FROM {bus_records | messages | timed | split | geocoded | classified}
