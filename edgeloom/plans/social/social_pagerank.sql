WITH RECURSIVE edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), shares AS (
    SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM edges
), changes(id, change) AS (
    SELECT id, 0.15::DOUBLE FROM people
    UNION ALL
    SELECT dst, 0.85 * sum(change / out_degree)
    FROM changes JOIN shares ON src = id WHERE change - 0.01 > 1e-12 GROUP BY dst
)
SELECT id, sum(change) / avg(sum(change)) OVER () AS pagerank FROM changes GROUP BY id
