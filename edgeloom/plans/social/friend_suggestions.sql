WITH edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people) AND relationship = 'friend'
), neighbours AS (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst
)
SELECT x.src AS id, row_number() OVER (PARTITION BY x.src ORDER BY count(*) DESC, y.dst) AS place,
    y.dst AS candidate_id, count(*) AS shared_friends
FROM neighbours x JOIN neighbours y ON y.src = x.dst
WHERE x.src <> y.dst AND NOT EXISTS (SELECT 1 FROM neighbours z WHERE z.src = x.src AND z.dst = y.dst)
GROUP BY x.src, y.dst
QUALIFY place <= 5
