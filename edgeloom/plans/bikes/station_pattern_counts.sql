WITH names AS (
    SELECT DISTINCT name AS id FROM stations WHERE name IS NOT NULL
), routes AS (
    SELECT DISTINCT start_station AS src, end_station AS dst FROM trips
    WHERE src <> dst AND src IN (FROM names) AND dst IN (FROM names)
), paths AS (
    SELECT ab.src AS a, ab.dst AS b, bc.dst AS c, ac.src IS NOT NULL AS is_braced
    FROM routes ab JOIN routes bc ON ab.dst = bc.src AND ab.src <> bc.dst
    LEFT JOIN routes ac ON ac.src = ab.src AND ac.dst = bc.dst
), rings AS (
    SELECT there.a, there.is_braced
    FROM paths there JOIN paths back ON back.a = there.c AND back.c = there.a AND back.b <> there.b
), matches AS (
    SELECT 'shortcut' AS pattern, a AS id, 1 AS found FROM paths WHERE is_braced
    UNION ALL SELECT 'ring', a, 1 FROM rings
    UNION ALL SELECT 'braced_ring', a, 1 FROM rings WHERE is_braced
    UNION ALL SELECT unnest(['shortcut', 'ring', 'braced_ring']), id, NULL FROM names
)
SELECT pattern, id, count(found) AS match_count FROM matches GROUP BY ALL
