SELECT 'national_id' AS column_name, min(length("national_id"))::INTEGER AS min_length, max(length("national_id"))::INTEGER AS max_length, avg(length("national_id"))::DOUBLE AS avg_length FROM persons
UNION ALL
SELECT 'first_name' AS column_name, min(length("first_name"))::INTEGER AS min_length, max(length("first_name"))::INTEGER AS max_length, avg(length("first_name"))::DOUBLE AS avg_length FROM persons
UNION ALL
SELECT 'last_name' AS column_name, min(length("last_name"))::INTEGER AS min_length, max(length("last_name"))::INTEGER AS max_length, avg(length("last_name"))::DOUBLE AS avg_length FROM persons
UNION ALL
SELECT 'email' AS column_name, min(length("email"))::INTEGER AS min_length, max(length("email"))::INTEGER AS max_length, avg(length("email"))::DOUBLE AS avg_length FROM persons
UNION ALL
SELECT 'gender' AS column_name, min(length("gender"))::INTEGER AS min_length, max(length("gender"))::INTEGER AS max_length, avg(length("gender"))::DOUBLE AS avg_length FROM persons
UNION ALL
SELECT 'birth_date_text' AS column_name, min(length("birth_date_text"))::INTEGER AS min_length, max(length("birth_date_text"))::INTEGER AS max_length, avg(length("birth_date_text"))::DOUBLE AS avg_length FROM persons
UNION ALL
SELECT 'city' AS column_name, min(length("city"))::INTEGER AS min_length, max(length("city"))::INTEGER AS max_length, avg(length("city"))::DOUBLE AS avg_length FROM persons
UNION ALL
SELECT 'status' AS column_name, min(length("status"))::INTEGER AS min_length, max(length("status"))::INTEGER AS max_length, avg(length("status"))::DOUBLE AS avg_length FROM persons
UNION ALL
SELECT 'segment' AS column_name, min(length("segment"))::INTEGER AS min_length, max(length("segment"))::INTEGER AS max_length, avg(length("segment"))::DOUBLE AS avg_length FROM persons
UNION ALL
SELECT 'income_text' AS column_name, min(length("income_text"))::INTEGER AS min_length, max(length("income_text"))::INTEGER AS max_length, avg(length("income_text"))::DOUBLE AS avg_length FROM persons
UNION ALL
SELECT 'notes' AS column_name, min(length("notes"))::INTEGER AS min_length, max(length("notes"))::INTEGER AS max_length, avg(length("notes"))::DOUBLE AS avg_length FROM persons
