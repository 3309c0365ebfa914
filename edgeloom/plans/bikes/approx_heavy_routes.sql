SELECT start_station AS src, end_station AS dst, count(*) AS estimated_trips
FROM trips WHERE start_station IS NOT NULL AND end_station IS NOT NULL
GROUP BY start_station, end_station
QUALIFY count(*) >= 0.001 * sum(count(*)) OVER ()
