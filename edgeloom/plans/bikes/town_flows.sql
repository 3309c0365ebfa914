WITH towns AS (
    SELECT name, min(landmark) AS town FROM stations WHERE landmark IS NOT NULL GROUP BY name
)
SELECT a.town AS from_town, b.town AS to_town, count(*) AS trip_count,
    count(DISTINCT (start_station, end_station)) AS route_count,
    avg(duration) FILTER (duration > 0) AS mean_duration
FROM trips JOIN towns a ON a.name = start_station JOIN towns b ON b.name = end_station
GROUP BY ALL
