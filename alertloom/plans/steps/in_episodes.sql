-- The split, timed rows that have a place, an id and a time, with their episode's `started_at`.
WITH marked AS (
    SELECT *, coalesce(posted > lag(posted) OVER in_order + INTERVAL 30 MINUTE, true) AS starts
    FROM input
    WHERE name <> '' AND id IS NOT NULL AND posted IS NOT NULL
    WINDOW in_order AS (PARTITION BY name ORDER BY posted)
)
SELECT *, max(posted) FILTER (starts) OVER (PARTITION BY name ORDER BY posted) AS started_at
FROM marked
