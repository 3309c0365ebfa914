WITH vertices(graph, id) AS (
    SELECT 'bike', name FROM stations
    UNION ALL SELECT 'social', id::VARCHAR FROM people
    UNION ALL SELECT 'management', id::VARCHAR FROM people
    UNION ALL SELECT 'team', id FROM players
    UNION ALL SELECT 'road', id FROM junctions
), edges(graph, src, dst) AS (
    SELECT 'bike', start_station, end_station FROM trips
    UNION ALL SELECT 'social', src::VARCHAR, dst::VARCHAR FROM relationships
    UNION ALL SELECT 'management', src::VARCHAR, dst::VARCHAR FROM reporting_lines
    UNION ALL SELECT 'team', src, dst FROM teammates
    UNION ALL SELECT 'road', src, dst FROM roads
), valid AS (
    SELECT * FROM edges e
    WHERE EXISTS (SELECT 1 FROM vertices v WHERE v.graph = e.graph AND v.id = e.src)
        AND EXISTS (SELECT 1 FROM vertices v WHERE v.graph = e.graph AND v.id = e.dst)
), ids AS (
    SELECT graph, id, count(*) AS copies FROM vertices WHERE id IS NOT NULL GROUP BY ALL
), isolated AS (
    SELECT graph, id FROM ids EXCEPT SELECT graph, unnest([src, dst]) FROM valid
)
SELECT graph,
    (SELECT count(*) FROM vertices WHERE graph = g.graph) AS vertex_rows,
    (SELECT count(*) FROM vertices WHERE graph = g.graph AND id IS NULL) AS null_ids,
    (SELECT count(*) FROM ids WHERE graph = g.graph AND copies > 1) AS repeated_ids,
    (SELECT count(*) FROM edges WHERE graph = g.graph) AS edge_rows,
    (SELECT count(*) FROM edges WHERE graph = g.graph AND (src IS NULL OR dst IS NULL)) AS null_end_edges,
    (SELECT count(*) FROM edges WHERE graph = g.graph AND src IS NOT NULL AND dst IS NOT NULL)
        - (SELECT count(*) FROM valid WHERE graph = g.graph) AS dangling_edges,
    (SELECT count(*) FROM valid WHERE graph = g.graph AND src = dst) AS self_loops,
    (SELECT count(*) - count(DISTINCT (src, dst)) FROM valid WHERE graph = g.graph) AS parallel_edges,
    (SELECT count(*) FROM isolated WHERE graph = g.graph) AS isolated_vertices
FROM (VALUES ('bike'), ('social'), ('management'), ('team'), ('road')) g(graph)
