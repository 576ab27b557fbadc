WITH records AS (SELECT * FROM {bus_records | messages | split}),
served AS (
    SELECT partition_no, offset_no, id, (
        SELECT model_id FROM saved_models
        WHERE timezone('UTC', saved_at) <= sent_at
        ORDER BY saved_at DESC, model_id DESC
        LIMIT 1
    ) AS model_id
    FROM records
)
SELECT served.*, class_name AS prediction
FROM served LEFT JOIN {records | scored} USING (partition_no, offset_no, model_id)
