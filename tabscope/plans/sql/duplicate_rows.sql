SELECT * FROM persons WHERE national_id IN (SELECT national_id FROM persons WHERE national_id IS NOT NULL GROUP BY national_id HAVING count(*) > 1)
