SELECT row_number() OVER (ORDER BY count(*) DESC, start_station, end_station) AS place,
    start_station AS src, end_station AS dst, count(*) AS trip_count
FROM trips WHERE start_station IS NOT NULL AND end_station IS NOT NULL
GROUP BY start_station, end_station
QUALIFY place <= 20
