-- The component of the most linked person is found on its own, so that only the others need all their pairs.
WITH RECURSIVE edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), hub AS (
    SELECT dst AS id FROM edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1
), after_hub(id) AS (
    SELECT id FROM hub UNION SELECT dst FROM after_hub JOIN edges ON src = id
), before_hub(id) AS (
    SELECT id FROM hub UNION SELECT src FROM before_hub JOIN edges ON dst = id
), giant AS (
    SELECT id FROM after_hub INTERSECT SELECT id FROM before_hub
), other_people AS (
    SELECT id FROM people EXCEPT SELECT id FROM giant
), other_edges AS (
    SELECT * FROM edges WHERE src IN (SELECT id FROM other_people) AND dst IN (SELECT id FROM other_people)
), reaches(root, id) AS (
    SELECT id, id FROM other_people UNION SELECT root, dst FROM reaches JOIN other_edges ON src = id
), labels(id, component) AS (
    SELECT id, min(id) OVER () FROM giant
    UNION ALL
    SELECT there.root, min(there.id)
    FROM reaches there JOIN reaches back ON back.root = there.id AND back.id = there.root
    GROUP BY there.root
)
SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
