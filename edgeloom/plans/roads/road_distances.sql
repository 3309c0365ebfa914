WITH RECURSIVE edges AS (
    SELECT * FROM roads
    WHERE src IN (SELECT id FROM junctions) AND dst IN (SELECT id FROM junctions) AND score >= 0
), best(id, cost) USING KEY (id) AS (
    SELECT id, [0::BIGINT, 0] FROM junctions WHERE id = 'a'
    UNION ALL
    SELECT e.dst, min([b.cost[1] + e.score, b.cost[2] + 1])
    FROM best b JOIN edges e ON e.src = b.id LEFT JOIN recurring.best known ON known.id = e.dst
    WHERE known.id IS NULL OR [b.cost[1] + e.score, b.cost[2] + 1] < known.cost
    GROUP BY e.dst
), offers AS (
    SELECT src, dst AS id, [cost[1] + score, cost[2] + 1] AS cost FROM best JOIN edges ON src = id
)
SELECT id, cost[1] AS distance, cost[2] AS hops, min(src) AS previous_id
FROM best LEFT JOIN offers USING (id, cost) GROUP BY ALL
