SELECT name AS id, station_id, lat, lon, dockcount, landmark, installation,
    (SELECT count(*) FROM trips WHERE start_station = s.name) AS departures,
    (SELECT count(*) FROM trips WHERE end_station = s.name) AS arrivals
FROM (SELECT DISTINCT * FROM stations) s
