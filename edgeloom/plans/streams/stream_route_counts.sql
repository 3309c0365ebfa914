SELECT start_station AS src, end_station AS dst, count(*) AS trip_count, max(start_time) AS last_start
FROM trips WHERE start_station IS NOT NULL AND end_station IS NOT NULL
GROUP BY ALL
