SELECT a.id AS a_id, a.age AS a_age, b.id AS b_id, b.age AS b_age,
    ab.relationship AS ab_relationship, ba.relationship AS ba_relationship
FROM relationships ab JOIN relationships ba ON ba.src = ab.dst AND ba.dst = ab.src
JOIN people a ON a.id = ab.src JOIN people b ON b.id = ab.dst
WHERE b.age > 30
