WITH RECURSIVE names AS (
    SELECT DISTINCT name AS id FROM stations WHERE name IS NOT NULL
), edges AS (
    SELECT start_station AS src, end_station AS dst FROM trips
    WHERE left(md5('42:' || trip_id), 8) < '1999999a'
        AND start_station IN (SELECT id FROM names) AND end_station IN (SELECT id FROM names)
), neighbours AS (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst
), labels(id, component) USING KEY (id) AS (
    SELECT id, id FROM names
    UNION ALL
    SELECT e.dst, min(l.component)
    FROM labels l JOIN neighbours e ON e.src = l.id JOIN recurring.labels known ON known.id = e.dst
    WHERE l.component < known.component
    GROUP BY e.dst
)
SELECT id, component FROM labels WHERE component <> (SELECT min(id) FROM names)
