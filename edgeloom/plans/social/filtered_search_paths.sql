WITH RECURSIVE edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), walks(ids, labels) AS (
    SELECT [id], []::VARCHAR[] FROM people WHERE name = 'Ysolvene'
    UNION ALL
    SELECT list_append(w.ids, e.dst), list_append(w.labels, e.relationship)
    FROM walks w JOIN edges e ON e.src = w.ids[-1]
    WHERE len(w.labels) < 3 AND e.relationship <> 'friend'
), arrived AS (
    SELECT ids, labels, len(labels) AS hops FROM walks WHERE ids[-1] IN (SELECT id FROM people WHERE age < 32)
)
SELECT ids[1] AS from_id, ids[-1] AS to_id, hops, array_to_string(ids, '>') AS path,
    coalesce(array_to_string(labels, '>'), '') AS labels
FROM arrived QUALIFY hops = min(hops) OVER ()
