SELECT trip_id, start_station AS src, end_station AS dst, duration / 60 AS duration_minutes,
    CASE WHEN src = dst THEN 'round' WHEN src <> dst THEN 'one_way' ELSE 'incomplete' END AS trip_kind,
    CASE WHEN trip_kind = 'incomplete' OR duration IS NULL OR duration < 0 THEN 'infinity'::DOUBLE
        ELSE duration_minutes END AS edge_cost
FROM trips
