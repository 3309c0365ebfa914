SELECT 'vertex' AS kind, * FROM people
UNION ALL BY NAME
SELECT 'edge' AS kind, * FROM relationships
