SELECT least(start_station, end_station) AS a_id, greatest(start_station, end_station) AS b_id,
    count(*) FILTER (start_station < end_station) AS ab_trips,
    count(*) FILTER (start_station > end_station) AS ba_trips,
    ab_trips - ba_trips AS net_trips,
    ab_trips > 0 AND ba_trips > 0 AS is_mutual
FROM trips WHERE start_station <> end_station
GROUP BY a_id, b_id
