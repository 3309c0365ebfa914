-- Lists every shortest path, and credits each person inside it with the path's share of its pair.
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
), paths(source, target, distance, ids) AS (
    SELECT source, id, distance, [id] FROM best WHERE id = source
    UNION ALL
    SELECT p.source, e.dst, b.distance, list_append(p.ids, e.dst)
    FROM paths p JOIN arcs e ON e.src = p.target
    JOIN best b ON b.source = p.source AND b.id = e.dst AND b.distance = p.distance + e.cost
), shares AS (
    SELECT ids, 1 / count(*) OVER (PARTITION BY source, target) AS share FROM paths WHERE source < target
), credits(id, share) AS (
    SELECT unnest(ids[2:-2]), share FROM shares UNION ALL SELECT src, 0 FROM arcs
)
SELECT id, sum(share) AS betweenness FROM credits GROUP BY id
