WITH edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), degrees(direction, degree) AS (
    SELECT 'in', count(dst) FROM people LEFT JOIN edges ON dst = id GROUP BY id
    UNION ALL
    SELECT 'out', count(src) FROM people LEFT JOIN edges ON src = id GROUP BY id
)
SELECT direction, degree, count(*) AS people_count,
    (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS at_least_count
FROM degrees GROUP BY direction, degree
