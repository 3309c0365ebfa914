WITH RECURSIVE edges AS (
    SELECT * FROM roads
    WHERE src IN (SELECT id FROM junctions) AND dst IN (SELECT id FROM junctions)
), arcs(travel_mode, src, dst, cost) AS (
    SELECT 'directed', src, dst, score FROM edges WHERE score >= 0
    UNION SELECT 'undirected', src, dst, score FROM edges WHERE score >= 0
    UNION SELECT 'undirected', dst, src, score FROM edges WHERE score >= 0
), best(travel_mode, id, distance) USING KEY (travel_mode, id) AS (
    SELECT unnest(['directed', 'undirected']), id, 0::BIGINT FROM junctions WHERE id = 'a'
    UNION ALL
    SELECT e.travel_mode, e.dst, min(b.distance + e.cost)
    FROM best b JOIN arcs e ON e.travel_mode = b.travel_mode AND e.src = b.id
    LEFT JOIN recurring.best known ON known.travel_mode = e.travel_mode AND known.id = e.dst
    WHERE known.id IS NULL OR b.distance + e.cost < known.distance
    GROUP BY e.travel_mode, e.dst
), tight AS (
    SELECT e.travel_mode, e.src, e.dst FROM arcs e
    JOIN best s ON s.travel_mode = e.travel_mode AND s.id = e.src
    JOIN best d ON d.travel_mode = e.travel_mode AND d.id = e.dst
    WHERE s.distance + e.cost = d.distance
), tails(travel_mode, distance, ids) AS (
    SELECT travel_mode, distance, [id] FROM best WHERE id = 'z'
    UNION ALL
    SELECT t.travel_mode, t.distance, list_prepend(e.src, t.ids)
    FROM tails t JOIN tight e ON e.travel_mode = t.travel_mode AND e.dst = t.ids[1]
    WHERE t.ids[1] <> 'a' AND NOT list_contains(t.ids, e.src)
), routes AS (
    SELECT * FROM tails WHERE ids[1] = 'a'
)
SELECT travel_mode, distance, len(ids) - 1 AS hops, array_to_string(ids, '>') AS path FROM routes
QUALIFY row_number() OVER (PARTITION BY travel_mode ORDER BY len(ids), list_reverse(ids)) = 1
