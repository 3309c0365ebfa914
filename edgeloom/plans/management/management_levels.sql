WITH RECURSIVE arcs AS (
    SELECT DISTINCT src, dst FROM reporting_lines
    WHERE relationship = 'manager' AND src <> dst AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
),
reach(above, id) AS (
    SELECT id, id FROM (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs)
    UNION
    SELECT above, dst FROM reach JOIN arcs ON src = id
),
units AS (
    SELECT down.id, min(down.above) AS unit_id
    FROM reach down JOIN reach up ON up.above = down.id AND up.id = down.above GROUP BY ALL
),
manages AS (
    SELECT DISTINCT a.unit_id AS src, b.unit_id AS dst
    FROM arcs JOIN units a ON a.id = arcs.src JOIN units b ON b.id = arcs.dst WHERE a.unit_id <> b.unit_id
),
ways(unit_id, steps, top_id) AS (
    SELECT unit_id, 0::BIGINT, unit_id FROM units WHERE unit_id NOT IN (SELECT dst FROM manages)
    UNION
    SELECT dst, steps + 1, top_id FROM ways JOIN manages ON src = unit_id
)
SELECT id, unit_id, max(steps) AS chart_level, min(top_id) AS top_id FROM units JOIN ways USING (unit_id) GROUP BY ALL
