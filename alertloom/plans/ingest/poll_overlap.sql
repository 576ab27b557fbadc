WITH pages AS (
    SELECT *, list_distinct([item ->> 'id' FOR item IN items]) AS ids,
        row_number() OVER (PARTITION BY search_query ORDER BY polled_at, response_id) AS page_no
    FROM {search_responses | answered}
    WHERE len(items) > 0
),
listed AS (SELECT response_id, search_query, page_no, unnest(ids) AS id FROM pages),
fresh AS (
    SELECT response_id, count(*) AS new_count
    FROM listed
    WHERE NOT EXISTS (
        FROM listed AS earlier
        WHERE earlier.search_query = listed.search_query AND earlier.id = listed.id
            AND earlier.page_no < listed.page_no
    )
    GROUP BY ALL
)
SELECT response_id, search_query, len(items)::INT AS item_count, len(ids)::INT AS id_count,
    coalesce(new_count, 0)::INT AS new_ids,
    page_no > 1 AND item_count >= 100 AND new_ids = id_count AS maybe_gap
FROM pages LEFT JOIN fresh USING (response_id)
