WITH listed AS (
    SELECT * FROM stations WHERE name <> ''
), ends(raw_name, terminal) AS (
    SELECT start_station, start_terminal FROM trips UNION ALL SELECT end_station, end_terminal FROM trips
)
SELECT raw_name, terminal, (SELECT min(name) FROM listed WHERE station_id = terminal) AS repaired_name,
    count(*) AS end_count
FROM ends WHERE NOT EXISTS (SELECT 1 FROM listed WHERE name = raw_name)
GROUP BY raw_name, terminal
