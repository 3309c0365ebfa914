SELECT trip_id, start_station, end_station, logged_at FROM trips
WHERE left(md5('42:' || trip_id), 8) < '1999999a'
