SELECT 'persons' AS table_name, 'birth_date_text' AS column_name, count(*)::BIGINT AS total_rows, count_if((birth_date_text IS NOT NULL AND coalesce(NOT regexp_matches(birth_date_text, '^(?:0[1-9]|[12][0-9]|3[01])\.(?:0[1-9]|1[0-2])\.[0-9]{4}$'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((birth_date_text IS NOT NULL AND coalesce(NOT regexp_matches(birth_date_text, '^(?:0[1-9]|[12][0-9]|3[01])\.(?:0[1-9]|1[0-2])\.[0-9]{4}$'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((birth_date_text IS NOT NULL AND coalesce(NOT regexp_matches(birth_date_text, '^(?:0[1-9]|[12][0-9]|3[01])\.(?:0[1-9]|1[0-2])\.[0-9]{4}$'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'transfers' AS table_name, 'value_date_text' AS column_name, count(*)::BIGINT AS total_rows, count_if((value_date_text IS NOT NULL AND coalesce(NOT regexp_matches(value_date_text, '^(?:0[1-9]|[12][0-9]|3[01])\.(?:0[1-9]|1[0-2])\.[0-9]{4}$'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((value_date_text IS NOT NULL AND coalesce(NOT regexp_matches(value_date_text, '^(?:0[1-9]|[12][0-9]|3[01])\.(?:0[1-9]|1[0-2])\.[0-9]{4}$'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((value_date_text IS NOT NULL AND coalesce(NOT regexp_matches(value_date_text, '^(?:0[1-9]|[12][0-9]|3[01])\.(?:0[1-9]|1[0-2])\.[0-9]{4}$'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM transfers
