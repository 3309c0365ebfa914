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
), walks(ids, labels) AS (
    SELECT [id], []::VARCHAR[] FROM people WHERE name = 'Ysolvene'
    UNION ALL
    SELECT list_append(w.ids, e.dst), list_append(w.labels, e.relationship)
    FROM walks w JOIN edges e ON e.src = w.ids[-1]
    WHERE len(w.labels) < 3 AND e.relationship <> 'friend'
), arrived AS (
    SELECT ids, labels, len(labels) AS hops FROM walks WHERE ids[-1] IN (SELECT id FROM people WHERE age < 32)
), chains AS (
    SELECT ab.src = bc.dst AS is_mutual, b.age
    FROM edges ab JOIN edges bc ON bc.src = ab.dst JOIN people b ON b.id = ab.dst
), aged AS (
    SELECT e.*, s.age AS src_age, d.age AS dst_age
    FROM edges e JOIN people s ON s.id = e.src JOIN people d ON d.id = e.dst
), friendships AS (
    SELECT * FROM aged WHERE relationship = 'friend' AND src_age > 30 AND dst_age > 30
)
SELECT 'youngest_age' AS metric, min(age) AS amount FROM people
UNION ALL SELECT 'follow_edges', count(*) FROM relationships WHERE relationship = 'follow'
UNION ALL SELECT 'two_hop_chains', count(*) FROM chains WHERE NOT is_mutual
UNION ALL SELECT 'mutual_links', count(*) FROM chains WHERE is_mutual
UNION ALL SELECT 'mutual_over_30', count(*) FROM chains WHERE is_mutual AND age > 30
UNION ALL SELECT 'subgraph_edges', count(*) FROM friendships
UNION ALL SELECT 'subgraph_vertices', count(*) FROM (SELECT src FROM friendships UNION SELECT dst FROM friendships)
UNION ALL SELECT 'search_hops', min(hops) FROM arrived
UNION ALL SELECT 'ratio_vertices', count(src)
    FROM (SELECT src FROM relationships INTERSECT SELECT dst FROM relationships)
UNION ALL SELECT 'landmark_pairs', count(*) FROM reached
UNION ALL SELECT 'summed_ages', sum(age)::BIGINT FROM (SELECT unnest([src_age, dst_age]) AS age FROM aged)
