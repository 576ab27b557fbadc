SELECT name AS place, started_at, max(posted) AS ended_at, count(DISTINCT id) AS alerts
FROM {bus_records | messages | timed | split | in_episodes}
GROUP BY name, started_at
