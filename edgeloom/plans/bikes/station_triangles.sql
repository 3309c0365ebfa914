WITH routes AS (
    SELECT start_station AS src, end_station AS dst, count(*) AS n FROM trips
    WHERE start_station IN (SELECT name FROM stations) AND end_station IN (SELECT name FROM stations)
    GROUP BY ALL
)
SELECT ab.src AS a_id, bc.src AS b_id, ca.src AS c_id, (ab.n::HUGEINT * bc.n * ca.n)::DECIMAL(38, 0) AS match_count
FROM routes ab JOIN routes bc ON bc.src = ab.dst JOIN routes ca ON ca.src = bc.dst AND ca.dst = ab.src
