WITH stored AS (SELECT * FROM {index_docs | current}),
sent AS (
    SELECT * FROM {bus_records | messages | timed | split | geocoded | classified}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY sent_at DESC, partition_no DESC, offset_no DESC
    ) = 1
)
SELECT id, timezone('UTC', created_at) AS created_at, lat, lng, tweet, geo, prediction,
    'kept' AS origin
FROM stored ANTI JOIN sent USING (id)
UNION ALL
SELECT id, posted, lat, lng, tweet, geo, class_name,
    if(id IN (SELECT id FROM stored), 'updated', 'inserted')
FROM sent
