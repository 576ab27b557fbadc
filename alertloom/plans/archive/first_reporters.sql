WITH entrances AS (
    SELECT author, (epoch_us(min(posted)) - epoch_us(started_at)) / 1e6 AS lag_seconds
    FROM {posts | latest | timed | split | in_episodes}
    WHERE author IS NOT NULL
    GROUP BY name, started_at, author
)
SELECT author, count(*) AS episodes, count(*) FILTER (lag_seconds = 0) AS led,
    avg(lag_seconds) FILTER (lag_seconds > 0) AS mean_lag_seconds
FROM entrances
GROUP BY author
