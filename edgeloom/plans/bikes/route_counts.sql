SELECT start_station AS src, end_station AS dst, count(*) AS trip_count
FROM trips WHERE 'Velmora Quay' IN (start_station, end_station)
GROUP BY ALL
