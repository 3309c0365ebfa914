WITH towns AS (
    SELECT name, min(landmark) AS town FROM stations WHERE landmark IS NOT NULL GROUP BY name
), flows AS (
    SELECT a.town AS from_town, b.town AS to_town
    FROM trips JOIN towns a ON a.name = start_station JOIN towns b ON b.name = end_station
), shares AS (
    SELECT count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT unnest([from_town, to_town]) AS town FROM flows) GROUP BY town
)
SELECT (SELECT count(*) FROM shares) AS community_count,
    avg((from_town = to_town)::INTEGER) AS inside_share,
    inside_share - (SELECT sum(share * share) FROM shares) AS modularity
FROM flows
