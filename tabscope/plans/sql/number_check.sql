SELECT 'persons' AS table_name, 'first_name' AS column_name, count(*)::BIGINT AS total_rows, count_if((first_name IS NOT NULL AND coalesce(regexp_matches(first_name, '[0-9]'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((first_name IS NOT NULL AND coalesce(regexp_matches(first_name, '[0-9]'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((first_name IS NOT NULL AND coalesce(regexp_matches(first_name, '[0-9]'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'city' AS column_name, count(*)::BIGINT AS total_rows, count_if((city IS NOT NULL AND coalesce(regexp_matches(city, '[0-9]'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((city IS NOT NULL AND coalesce(regexp_matches(city, '[0-9]'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((city IS NOT NULL AND coalesce(regexp_matches(city, '[0-9]'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'transfers' AS table_name, 'description' AS column_name, count(*)::BIGINT AS total_rows, count_if((description IS NOT NULL AND coalesce(regexp_matches(description, '[0-9]'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((description IS NOT NULL AND coalesce(regexp_matches(description, '[0-9]'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((description IS NOT NULL AND coalesce(regexp_matches(description, '[0-9]'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM transfers
