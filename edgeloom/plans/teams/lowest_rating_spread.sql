WITH RECURSIVE edges AS (
    SELECT * FROM teammates
    WHERE src IN (SELECT id FROM players) AND dst IN (SELECT id FROM players)
), upstream(id, source, hops) AS (
    SELECT id, id, 0 FROM players
    UNION
    SELECT id, src, hops + 1 FROM upstream JOIN edges ON dst = source WHERE hops < 4
)
SELECT p.id, p.rating, s.rating AS min_rating, s.id AS min_rating_id
FROM players p JOIN upstream u ON u.id = p.id
LEFT JOIN players s ON s.id = u.source AND s.rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY s.rating NULLS LAST, s.id) = 1
