SELECT trip_id, start_station AS src, end_station AS dst, start_time, end_time, duration, logged_at
FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY logged_at DESC) = 1
