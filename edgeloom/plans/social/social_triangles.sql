WITH edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
)
SELECT ab.src AS a_id, bc.src AS b_id, ca.src AS c_id,
    ab.relationship AS ab_relationship, bc.relationship AS bc_relationship, ca.relationship AS ca_relationship
FROM edges ab JOIN edges bc ON bc.src = ab.dst JOIN edges ca ON ca.src = bc.dst AND ca.dst = ab.src
