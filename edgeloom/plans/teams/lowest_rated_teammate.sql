SELECT p.id, p.rating, t.id AS teammate_id, t.rating AS teammate_rating
FROM players p
LEFT JOIN teammates e ON e.dst = p.id
LEFT JOIN players t ON t.id = e.src AND t.rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY t.rating NULLS LAST, t.id) = 1
