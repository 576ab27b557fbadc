SELECT prediction, (floor(lat * 500) + dy)::INT AS cell_y, (floor(lng * 500) + dx)::INT AS cell_x,
    count(*) FILTER (dy = 0 AND dx = 0) AS docs, sum((3 - abs(dy)) * (3 - abs(dx)))::BIGINT AS heat
FROM {index_docs | on_map}, range(-2, 3) AS north(dy), range(-2, 3) AS east(dx)
GROUP BY ALL
