-- The records of delivered CSV files, numbered in `record_no`.
WITH lines AS (
    SELECT file_id, delivered_at,
        regexp_extract_all(csv_text || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1) AS records
    FROM input
),
numbered AS (
    SELECT file_id, delivered_at, unnest(records) AS record,
        generate_subscripts(records, 1) AS record_no
    FROM lines
),
cut AS (
    SELECT *, [
        nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS fields
    FROM numbered
    WHERE record_no > 1 AND record <> ''
)
SELECT file_id, delivered_at, record_no, fields[1] AS columnid, fields[2] AS id,
    fields[3] AS created_at, fields[4] AS tweet, fields[5] AS location, fields[6] AS type_incident,
    if(regexp_full_match(fields[7], '[+-]?\d+'), try_cast(fields[7] AS INT), NULL) AS sentiment
FROM cut
