WITH winners AS (
    SELECT * FROM {label_files | label_records | usable}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY delivered_at DESC, file_id DESC, record_no DESC
    ) = 1
)
SELECT id, created_at, tweet, location, type_incident, sentiment, 'kept' AS origin
FROM training_set ANTI JOIN winners USING (id)
UNION ALL
SELECT id, created_at, tweet, location, type_incident, sentiment,
    if(id IN (SELECT id FROM training_set), 'updated', 'inserted')
FROM winners
