WITH follows AS (
    SELECT DISTINCT src, dst FROM relationships
    WHERE relationship = 'follow' AND src != dst AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), shared AS (
    SELECT own.src AS id, count(*) AS followed
    FROM follows own JOIN follows other ON other.dst = own.dst AND other.src != own.src
    GROUP BY own.src, other.src
)
SELECT id, coalesce(sum(followed * (followed - 1) // 2), 0)::BIGINT AS lockstep_count
FROM people LEFT JOIN shared USING (id) GROUP BY id
