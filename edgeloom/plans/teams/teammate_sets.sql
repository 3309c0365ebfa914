WITH edges AS (
    SELECT * FROM teammates
    WHERE src IN (SELECT id FROM players) AND dst IN (SELECT id FROM players)
)
SELECT dst AS id, count(DISTINCT src) AS teammate_count, string_agg(DISTINCT src, ',' ORDER BY src) AS teammate_ids
FROM edges GROUP BY dst
