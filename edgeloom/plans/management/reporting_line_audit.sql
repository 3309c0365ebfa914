WITH RECURSIVE lines AS (
    SELECT src, dst, bool_or(relationship IS NOT DISTINCT FROM 'manager') AS is_direct FROM reporting_lines
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people) AND src <> dst GROUP BY ALL
), edges AS (
    SELECT src, dst FROM lines WHERE is_direct
), around(src, dst, id) AS (
    SELECT src, dst, src FROM lines
    UNION SELECT a.src, a.dst, e.dst FROM around a JOIN edges e ON e.src = a.id AND (e.src <> a.src OR e.dst <> a.dst)
), below(top, id) AS (
    FROM edges UNION SELECT top, dst FROM below JOIN edges ON src = id
)
SELECT *,
    EXISTS (FROM around a WHERE a.src = lines.src AND a.dst = lines.dst AND a.id = lines.dst) AS is_implied,
    EXISTS (FROM below WHERE top = lines.dst AND id = lines.src) AS is_upward
FROM lines
