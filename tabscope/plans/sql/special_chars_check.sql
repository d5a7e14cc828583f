SELECT 'accounts' AS table_name, 'iban' AS column_name, count(*)::BIGINT AS total_rows, count_if((iban IS NOT NULL AND coalesce(NOT regexp_matches(iban, '^[A-Za-z0-9]+$'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((iban IS NOT NULL AND coalesce(NOT regexp_matches(iban, '^[A-Za-z0-9]+$'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((iban IS NOT NULL AND coalesce(NOT regexp_matches(iban, '^[A-Za-z0-9]+$'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM accounts
UNION ALL
SELECT 'branches' AS table_name, 'branch_code' AS column_name, count(*)::BIGINT AS total_rows, count_if((branch_code IS NOT NULL AND coalesce(NOT regexp_matches(branch_code, '^[A-Za-z0-9]+$'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((branch_code IS NOT NULL AND coalesce(NOT regexp_matches(branch_code, '^[A-Za-z0-9]+$'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((branch_code IS NOT NULL AND coalesce(NOT regexp_matches(branch_code, '^[A-Za-z0-9]+$'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM branches
UNION ALL
SELECT 'persons' AS table_name, 'first_name' AS column_name, count(*)::BIGINT AS total_rows, count_if((first_name IS NOT NULL AND coalesce(NOT regexp_matches(first_name, '^[A-Za-zÇĞİÖŞÜçğıöşü ]+$'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((first_name IS NOT NULL AND coalesce(NOT regexp_matches(first_name, '^[A-Za-zÇĞİÖŞÜçğıöşü ]+$'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((first_name IS NOT NULL AND coalesce(NOT regexp_matches(first_name, '^[A-Za-zÇĞİÖŞÜçğıöşü ]+$'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
