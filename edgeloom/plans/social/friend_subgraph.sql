WITH older AS (
    SELECT * FROM people WHERE age > 30
), edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM older) AND dst IN (SELECT id FROM older) AND relationship = 'friend'
)
SELECT 'vertex' AS kind, id, name, age FROM older WHERE id IN (SELECT src FROM edges UNION SELECT dst FROM edges)
UNION ALL BY NAME
SELECT 'edge' AS kind, src, dst, relationship FROM edges
