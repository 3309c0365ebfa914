WITH edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), neighbours AS (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst
), corners AS (
    SELECT x.src FROM neighbours x JOIN neighbours y ON y.src = x.src AND x.dst < y.dst
    JOIN neighbours z ON z.src = x.dst AND z.dst = y.dst
), counted AS (
    SELECT id, (SELECT count(*) FROM neighbours WHERE src = id) AS neighbour_count,
        (SELECT count(*) FROM corners WHERE src = id) AS triangle_count
    FROM people
)
SELECT *, if(neighbour_count < 2, 0, 2 * triangle_count / (neighbour_count * (neighbour_count - 1))) AS coefficient
FROM counted
