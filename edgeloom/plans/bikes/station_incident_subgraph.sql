SELECT 'vertex' AS kind, name AS id, station_id FROM (SELECT DISTINCT * FROM stations)
UNION ALL BY NAME
SELECT 'edge' AS kind, trip_id, start_station AS src, end_station AS dst
FROM trips WHERE 'Velmora Quay' IN (start_station, end_station)
