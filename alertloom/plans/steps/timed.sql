-- Adds `posted`: created_at as a UTC time, null if it is unreadable.
WITH parts AS (
    SELECT *, regexp_extract(
        created_at,
        '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']
    ) AS part
    FROM input
)
SELECT * EXCLUDE (part),
    CASE WHEN part.day >= '0001' THEN
        try_cast(part.day || ' ' || part.clock AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(part.sign || part.hours AS INT) * 60
                + try_cast(part.sign || part.minutes AS INT),
            0
        ))
    END AS posted
FROM parts
