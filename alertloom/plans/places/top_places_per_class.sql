SELECT class_name AS prediction,
    (row_number() OVER (PARTITION BY class_name ORDER BY count(*) DESC, place_id))::INT AS rank_no,
    place_id, place_name, count(*) AS alerts
FROM {posts | latest | split | geocoded | classified}
WHERE located
GROUP BY class_name, place_id, place_name
QUALIFY rank_no <= 10
