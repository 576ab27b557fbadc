-- The bus records that hold a message with a text.
WITH records AS (SELECT * FROM input)
SELECT * FROM {records | decoded} WHERE status = 'ok'
