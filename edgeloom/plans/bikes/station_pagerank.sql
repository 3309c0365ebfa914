WITH RECURSIVE names AS (
    SELECT DISTINCT name AS id FROM stations WHERE name IS NOT NULL
), routes AS (
    SELECT start_station AS src, end_station AS dst, count(*) AS n FROM trips
    WHERE start_station IN (SELECT name FROM stations) AND end_station IN (SELECT name FROM stations)
    GROUP BY ALL
), shares AS (
    SELECT src, dst, n / sum(n) OVER (PARTITION BY src) AS share FROM routes
    UNION ALL
    SELECT id, id, 0 FROM names
), ranks(step, id, rank) AS (
    SELECT 0, id, 1::DOUBLE FROM names
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(rank * share)
    FROM ranks JOIN shares ON src = id WHERE step < 10 GROUP BY step, dst
)
SELECT id, rank / avg(rank) OVER () AS pagerank FROM ranks WHERE step = 10
