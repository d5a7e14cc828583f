SELECT * FROM persons ORDER BY person_id LIMIT 100
