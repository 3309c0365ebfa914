WITH RECURSIVE edges AS (
    SELECT * FROM roads
    WHERE src IN (SELECT id FROM junctions) AND dst IN (SELECT id FROM junctions) AND score >= 0
), best(id, distance, depot_id) USING KEY (id) AS (
    SELECT id, 0::BIGINT, id FROM junctions WHERE kind = 'depot'
    UNION ALL
    SELECT e.dst, min(b.distance + e.score), first(b.depot_id ORDER BY b.distance + e.score, b.depot_id)
    FROM best b JOIN edges e ON e.src = b.id LEFT JOIN recurring.best known ON known.id = e.dst
    WHERE known.id IS NULL OR (b.distance + e.score, b.depot_id) < (known.distance, known.depot_id)
    GROUP BY e.dst
)
SELECT id, depot_id, distance FROM junctions LEFT JOIN best USING (id)
