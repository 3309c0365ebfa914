WITH latest AS (
    SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY logged_at DESC) = 1
), steps AS (
    SELECT bike_id, end_terminal AS from_terminal,
        lead(start_terminal) OVER (PARTITION BY bike_id ORDER BY start_time, trip_id) AS to_terminal
    FROM latest WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT from_terminal, to_terminal, count(*) AS move_count, count(DISTINCT bike_id) AS bike_count
FROM steps WHERE from_terminal <> to_terminal
GROUP BY ALL
