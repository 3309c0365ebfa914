WITH RECURSIVE names AS (SELECT DISTINCT name FROM stations WHERE name IS NOT NULL),
routes AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, start_station AS src, end_station AS dst, count(*) AS n
    FROM trips
    WHERE start_time IS NOT NULL AND start_station IN (FROM names) AND end_station IN (FROM names)
    GROUP BY ALL
),
arcs AS (SELECT week_start, src, dst FROM routes UNION SELECT week_start, dst, src FROM routes),
reach(week_start, id, root) AS (
    SELECT week_start, src, src FROM arcs GROUP BY ALL HAVING src <= min(dst)
    UNION
    SELECT reach.week_start, dst, root FROM reach JOIN arcs ON arcs.week_start = reach.week_start AND src = id
    WHERE root < dst
),
labels AS (SELECT week_start, id, min(root) AS root FROM reach GROUP BY ALL),
groups AS (
    SELECT week_start, sum(n)::BIGINT AS active_stations,
        (SELECT count(*) FROM names) - sum(n)::BIGINT AS idle_stations,
        count(*) AS component_count, max(n) AS largest_component
    FROM (SELECT week_start, root, count(*) AS n FROM labels GROUP BY ALL) GROUP BY week_start
),
traffic AS (
    SELECT week_start, sum(n)::BIGINT AS trip_count, count(*) AS route_count, count(*) FILTER (is_new) AS new_routes
    FROM (SELECT *, week_start = min(week_start) OVER (PARTITION BY src, dst) AS is_new FROM routes) GROUP BY ALL
),
busiest AS (
    SELECT week_start, dst AS top_station, sum(n)::BIGINT AS top_arrivals FROM routes GROUP BY week_start, dst
    QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY sum(n) DESC, dst) = 1
)
FROM traffic JOIN groups USING (week_start) JOIN busiest USING (week_start)
