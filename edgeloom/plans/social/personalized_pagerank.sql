WITH RECURSIVE edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), shares AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges
    UNION ALL
    SELECT id, id, 0 FROM people
), ranks(step, source_id, id, rank) AS (
    (SELECT 0, id, id, 1::DOUBLE FROM people ORDER BY id LIMIT 4)
    UNION ALL
    SELECT step + 1, source_id, dst, 0.85 * sum(rank * share) + if(dst = source_id, 0.15, 0)
    FROM ranks JOIN shares ON src = id WHERE step < 10 GROUP BY step, source_id, dst
)
SELECT source_id, id, rank / sum(rank) OVER (PARTITION BY source_id) AS pagerank FROM ranks WHERE step = 10
