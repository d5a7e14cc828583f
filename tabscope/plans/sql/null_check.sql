SELECT 'persons' AS table_name, 'national_id' AS column_name, count(*)::BIGINT AS total_rows, count_if(national_id IS NULL)::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(national_id IS NULL) / count(*) END AS violation_pct, CASE WHEN count_if(national_id IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'last_name' AS column_name, count(*)::BIGINT AS total_rows, count_if(last_name IS NULL)::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(last_name IS NULL) / count(*) END AS violation_pct, CASE WHEN count_if(last_name IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'email' AS column_name, count(*)::BIGINT AS total_rows, count_if(email IS NULL)::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(email IS NULL) / count(*) END AS violation_pct, CASE WHEN count_if(email IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'transfers' AS table_name, 'account_id' AS column_name, count(*)::BIGINT AS total_rows, count_if(account_id IS NULL)::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(account_id IS NULL) / count(*) END AS violation_pct, CASE WHEN count_if(account_id IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM transfers
