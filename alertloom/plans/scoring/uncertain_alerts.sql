SELECT id, doc_no, tweet, class_name AS prediction,
    ['fires', 'robbery', 'accident', 'crime'][
        list_sort([{'doubt': -probability[i], 'position': i} FOR i IN range(1, 5)])[2].position
    ] AS runner_up,
    list_max(probability) AS confidence
FROM {index_docs | current | classified}
ANTI JOIN (SELECT id FROM training_set WHERE sentiment BETWEEN 0 AND 3) USING (id)
WHERE confidence < 0.6
