SELECT id, name, age FROM people WHERE age > 30 ORDER BY age, id LIMIT 1
