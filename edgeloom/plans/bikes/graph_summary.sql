SELECT
    (SELECT count(*) FROM (SELECT DISTINCT * FROM stations)) AS vertex_count,
    (SELECT count(*) FROM trips) AS edge_count
