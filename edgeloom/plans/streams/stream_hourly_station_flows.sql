WITH ends(station, moment, departing_trip, arriving_trip) AS (
    SELECT start_station, start_time, trip_id, NULL FROM trips
    UNION ALL
    SELECT end_station, end_time, NULL, trip_id FROM trips
)
SELECT station, date_trunc('hour', moment) AS hour_start,
    count(DISTINCT departing_trip) AS departures, count(DISTINCT arriving_trip) AS arrivals
FROM ends WHERE station IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL
