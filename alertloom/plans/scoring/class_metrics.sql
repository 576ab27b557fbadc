WITH counts AS (
    SELECT model_id, number,
        count(*) FILTER (sentiment = number) AS labelled,
        count(*) FILTER (class_no = number) AS predicted,
        count(*) FILTER (sentiment = number AND class_no = number) AS correct,
        avg((sentiment = class_no)::INT) AS accuracy
    FROM (SELECT model_id, unnest([0, 1, 2, 3]) AS number FROM saved_models)
    LEFT JOIN {training_set | usable | scored} USING (model_id)
    GROUP BY ALL
)
SELECT model_id, number AS class_no, labelled, predicted, correct,
    correct / nullif(predicted, 0) AS class_precision,
    correct / nullif(labelled, 0) AS class_recall,
    2 * correct / nullif(labelled + predicted, 0) AS f1, accuracy
FROM counts
