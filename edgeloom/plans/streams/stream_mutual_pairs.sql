WITH firsts AS (
    SELECT src, dst, min(created_at) AS since FROM relationships WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT x.src AS low_id, x.dst AS high_id, greatest(x.since, y.since) AS mutual_since
FROM firsts x JOIN firsts y ON y.src = x.dst AND y.dst = x.src WHERE x.src < x.dst
