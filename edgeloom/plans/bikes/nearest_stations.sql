WITH parsed AS (
    SELECT name, try_cast(lat AS DOUBLE) AS north, try_cast(lon AS DOUBLE) AS east FROM stations
    WHERE regexp_full_match(lat, ' *[+-]?[0-9]+(\.[0-9]+)? *') AND regexp_full_match(lon, ' *[+-]?[0-9]+(\.[0-9]+)? *')
), placed AS (
    SELECT name, radians(north) AS lat, radians(east) AS lon FROM parsed
    WHERE abs(north) <= 90 AND abs(east) <= 180
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY north, east) = 1
), distances AS (
    SELECT a.name AS id, b.name AS neighbour_id, round(2 * 6371000 * asin(sqrt(least(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2, 1
    ))))::BIGINT AS metres
    FROM placed a JOIN placed b ON a.name <> b.name
), nearest AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY metres, neighbour_id) AS place, neighbour_id, metres
    FROM distances QUALIFY place <= 3
)
SELECT *, (SELECT count(*) FROM trips WHERE start_station = id AND end_station = neighbour_id) AS trip_count
FROM nearest
