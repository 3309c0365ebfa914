WITH RECURSIVE legs AS (
    SELECT * FROM trips WHERE start_time <= end_time AND end_station <> 'Velmora Quay'
), reached(station, arrival_time) USING KEY (station) AS (
    SELECT end_station, min(end_time) FROM legs WHERE start_station = 'Velmora Quay' GROUP BY end_station
    UNION ALL
    SELECT l.end_station, min(l.end_time)
    FROM reached r JOIN legs l ON l.start_station = r.station AND l.start_time >= r.arrival_time
    LEFT JOIN recurring.reached known ON known.station = l.end_station
    WHERE known.station IS NULL OR l.end_time < known.arrival_time
    GROUP BY l.end_station
)
SELECT station, arrival_time FROM reached
