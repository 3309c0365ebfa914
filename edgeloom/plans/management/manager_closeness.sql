WITH RECURSIVE edges AS (
    SELECT * FROM reporting_lines
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people) AND src <> dst AND weight > 0
), arcs AS (
    SELECT src, dst, min(weight) AS cost
    FROM (SELECT src, dst, weight FROM edges UNION ALL SELECT dst, src, weight FROM edges)
    GROUP BY ALL
), best(source, id, distance) USING KEY (source, id) AS (
    SELECT DISTINCT src, src, 0::BIGINT FROM arcs
    UNION ALL
    SELECT b.source, e.dst, min(b.distance + e.cost)
    FROM best b JOIN arcs e ON e.src = b.id
    LEFT JOIN recurring.best known ON known.source = b.source AND known.id = e.dst
    WHERE known.id IS NULL OR b.distance + e.cost < known.distance
    GROUP BY b.source, e.dst
)
SELECT id, count(*) AS reached, sum(distance)::BIGINT AS total_distance, max(distance) AS farthest,
    count(*) / sum(distance) AS closeness
FROM best WHERE id <> source GROUP BY id
