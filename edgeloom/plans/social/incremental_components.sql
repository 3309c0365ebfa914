WITH RECURSIVE edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), arcs AS (
    SELECT src, dst, created_at FROM edges UNION ALL SELECT dst, src, created_at FROM edges
), old_arcs AS (
    SELECT * FROM arcs WHERE created_at IS NULL OR created_at < TIMESTAMP '2024-03-25'
), old_labels(id, component) USING KEY (id) AS (
    SELECT id, id FROM people
    UNION ALL
    SELECT e.dst, min(l.component)
    FROM old_labels l JOIN old_arcs e ON e.src = l.id JOIN recurring.old_labels known ON known.id = e.dst
    WHERE l.component < known.component
    GROUP BY e.dst
), labels(id, component) USING KEY (id) AS (
    SELECT id, id FROM people
    UNION ALL
    SELECT e.dst, min(l.component)
    FROM labels l JOIN arcs e ON e.src = l.id JOIN recurring.labels known ON known.id = e.dst
    WHERE l.component < known.component
    GROUP BY e.dst
)
SELECT id, old_labels.component AS old_component, labels.component FROM old_labels JOIN labels USING (id)
