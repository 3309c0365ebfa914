WITH latest AS (
    SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY logged_at DESC) = 1
), rides AS (
    SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY start_time, trip_id) AS n
    FROM latest WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT x.trip_id AS first_trip_id, x.bike_id, x.start_station AS a_id, y.start_station AS b_id,
    z.start_station AS c_id, x.start_time AS started_at, z.end_time AS ended_at
FROM rides x
JOIN rides y ON y.bike_id = x.bike_id AND y.n = x.n + 1 AND y.start_station = x.end_station
JOIN rides z ON z.bike_id = x.bike_id AND z.n = x.n + 2 AND z.start_station = y.end_station
WHERE z.end_station = a_id AND a_id <> b_id AND b_id <> c_id AND c_id <> a_id
