SELECT author, (row_number() OVER newest_first)::INT AS item_no, id, posted AS created_at, text
FROM {posts | latest | timed}
WHERE author IS NOT NULL AND posted IS NOT NULL
WINDOW newest_first AS (PARTITION BY author ORDER BY posted DESC, id DESC)
QUALIFY item_no <= 100
