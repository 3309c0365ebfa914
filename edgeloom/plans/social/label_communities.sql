WITH RECURSIVE edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people) AND relationship = 'friend'
), neighbours AS (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst
), labels(step, id, community) AS (
    SELECT 0, id, id FROM people
    UNION ALL
    SELECT step + 1, dst, first(community ORDER BY votes DESC, community)
    FROM (
        SELECT step, dst, community, count(*) AS votes
        FROM labels JOIN neighbours ON src = id WHERE step < 5 GROUP BY ALL
    )
    GROUP BY step, dst
), last_labels AS (
    SELECT id, arg_max(community, step) AS community FROM labels GROUP BY id
)
SELECT id, community, count(*) OVER (PARTITION BY community) AS community_size FROM last_labels
