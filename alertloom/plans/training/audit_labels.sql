SELECT columnid, id, sentiment,
    CASE
        WHEN tweet IS NULL THEN 'no_tweet'
        WHEN sentiment IS NULL THEN 'no_label'
        WHEN sentiment NOT BETWEEN 0 AND 3 THEN 'bad_label'
        WHEN list_position(
            ['fires', 'robbery', 'accident', 'crime'], trim(lower(type_incident), ' ')
        ) - 1 <> sentiment THEN 'name_mismatch'
        WHEN EXISTS (
            FROM training_set AS other
            WHERE other.id = own.id AND other.sentiment <> own.sentiment
                AND other.sentiment BETWEEN 0 AND 3
        ) THEN 'conflict'
        ELSE 'ok'
    END AS verdict
FROM training_set AS own
