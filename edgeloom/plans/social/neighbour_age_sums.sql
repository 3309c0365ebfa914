WITH edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), messages(receiver, sender) AS (
    SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges
)
SELECT receiver AS id, sum(age)::BIGINT AS summed_ages, count(*) AS message_count
FROM messages JOIN people ON people.id = sender WHERE age IS NOT NULL
GROUP BY receiver
