WITH edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people) AND src <> dst AND relationship = 'follow'
)
SELECT id, (SELECT count(DISTINCT src) FROM edges WHERE dst = id) AS follower_count,
    (SELECT count(DISTINCT dst) FROM edges WHERE src = id) AS followed_count
FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
