WITH edges AS (
    SELECT * FROM relationships
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
)
SELECT ab.src AS a_id, ab.dst AS b_id, bc.dst AS c_id,
    ab.relationship AS ab_relationship, bc.relationship AS bc_relationship
FROM edges ab JOIN edges bc ON bc.src = ab.dst WHERE ab.src <> bc.dst
