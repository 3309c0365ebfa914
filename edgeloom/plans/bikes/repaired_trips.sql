WITH listed AS (
    SELECT * FROM stations WHERE name <> ''
)
SELECT t.* REPLACE (
    coalesce(
        (SELECT min(name) FROM listed WHERE name = t.start_station),
        (SELECT min(name) FROM listed WHERE station_id = t.start_terminal),
        t.start_station
    ) AS start_station,
    coalesce(
        (SELECT min(name) FROM listed WHERE name = t.end_station),
        (SELECT min(name) FROM listed WHERE station_id = t.end_terminal),
        t.end_station
    ) AS end_station
)
FROM trips t
