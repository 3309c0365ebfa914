WITH starts AS (
    SELECT bike_id, start_time, count(DISTINCT trip_id) AS rides,
        start_time > lag(start_time) OVER (PARTITION BY bike_id ORDER BY start_time) + INTERVAL 60 MINUTE AS after_pause
    FROM trips WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY bike_id, start_time
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY bike_id ORDER BY start_time) AS burst FROM starts
)
SELECT bike_id, min(start_time) AS first_start, max(start_time) AS last_start, sum(rides)::BIGINT AS ride_count
FROM numbered GROUP BY bike_id, burst
