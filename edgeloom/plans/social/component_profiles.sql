WITH RECURSIVE edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people) AND relationship = 'friend'
), neighbours AS (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst
), labels(id, component) USING KEY (id) AS (
    SELECT id, id FROM people
    UNION ALL
    SELECT e.dst, min(l.component)
    FROM labels l JOIN neighbours e ON e.src = l.id JOIN recurring.labels known ON known.id = e.dst
    WHERE l.component < known.component
    GROUP BY e.dst
), counted AS (
    SELECT id, age, component, (SELECT count(*) FROM neighbours WHERE src = id) AS friends
    FROM people JOIN labels USING (id)
)
SELECT component, count(*) AS members, (sum(friends) // 2)::BIGINT AS friendships, min(age) AS youngest_age,
    avg(age) AS mean_age, first(id ORDER BY friends DESC, id) AS hub_id
FROM counted GROUP BY component
