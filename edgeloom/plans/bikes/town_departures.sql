WITH towns AS (SELECT name, min(landmark) AS town FROM stations GROUP BY name)
SELECT town, subscriber_type, count(*) AS trip_count, max(duration) AS longest_duration
FROM trips JOIN towns ON name = start_station
GROUP BY town, subscriber_type
