SELECT row_number() OVER (ORDER BY count(*) DESC, end_station) AS place, end_station AS id, count(*) AS in_degree
FROM trips WHERE end_station IS NOT NULL
GROUP BY end_station
QUALIFY place <= 5
