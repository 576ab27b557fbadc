SELECT place_id, lat, lng, id, posted AS created_at, tweet
FROM {bus_records | messages | timed | split | geocoded}
WHERE posted IS NOT NULL AND located
QUALIFY row_number() OVER (
    PARTITION BY place_id ORDER BY posted DESC, sent_at DESC, partition_no DESC, offset_no DESC
) = 1
