WITH RECURSIVE busy AS (
    SELECT floor(lat * 500)::INT AS cell_y, floor(lng * 500)::INT AS cell_x, count(*) AS docs
    FROM {index_docs | on_map}
    GROUP BY ALL
    HAVING docs >= 3
),
reached AS (
    SELECT cell_y, cell_x, docs, cell_y AS y, cell_x AS x, docs AS docs_there FROM busy
    UNION
    SELECT reached.cell_y, reached.cell_x, reached.docs, busy.cell_y, busy.cell_x, busy.docs
    FROM reached JOIN busy ON abs(busy.cell_y - y) <= 1 AND abs(busy.cell_x - x) <= 1
)
SELECT cell_y, cell_x, docs, min(y) AS anchor_y, first(x ORDER BY y, x) AS anchor_x,
    count(*) AS region_cells, sum(docs_there)::BIGINT AS region_docs
FROM reached
GROUP BY ALL
