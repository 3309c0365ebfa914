WITH RECURSIVE edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), landmarks AS (
    SELECT id FROM people QUALIFY row_number() OVER (ORDER BY id) IN (1, 4)
), reached(landmark, id, hops) USING KEY (landmark, id) AS (
    SELECT id, id, 0::BIGINT FROM landmarks
    UNION ALL
    SELECT DISTINCT r.landmark, e.src, r.hops + 1
    FROM reached r JOIN edges e ON e.dst = r.id
    LEFT JOIN recurring.reached known ON known.landmark = r.landmark AND known.id = e.src
    WHERE known.id IS NULL
)
SELECT id, landmark, hops FROM people LEFT JOIN reached USING (id)
