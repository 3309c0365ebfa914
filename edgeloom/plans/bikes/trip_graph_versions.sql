WITH seen AS (
    SELECT false AS is_new, * FROM trips WHERE logged_at < TIMESTAMP '2024-03-25' UNION ALL SELECT true, * FROM trips
), latest AS (
    SELECT is_new, start_station AS src, end_station AS dst FROM seen
    QUALIFY row_number() OVER (PARTITION BY is_new, trip_id ORDER BY logged_at DESC) = 1
), edges AS (
    SELECT * FROM latest WHERE src IS NOT NULL AND dst IS NOT NULL
), items AS (
    SELECT 'route' AS kind, * FROM edges
    UNION ALL SELECT DISTINCT 'station', is_new, unnest([src, dst]), NULL FROM edges
)
SELECT kind, src, dst, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count,
    CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed'
        WHEN old_count = new_count THEN 'same' ELSE 'changed' END AS status
FROM items GROUP BY kind, src, dst
