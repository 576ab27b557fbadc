SELECT prediction AS old_prediction, class_name AS new_prediction, count(*) AS docs,
    count(DISTINCT id) AS alerts
FROM {index_docs | classified}
GROUP BY ALL
