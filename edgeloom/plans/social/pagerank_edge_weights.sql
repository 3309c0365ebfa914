WITH edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
)
SELECT src, dst, relationship, 1 / count(*) OVER (PARTITION BY src) AS weight FROM edges
