SELECT trip_id, end_station, end_terminal FROM trips
WHERE end_station IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations WHERE name = end_station)
