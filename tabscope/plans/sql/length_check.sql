SELECT 'persons' AS table_name, 'national_id' AS column_name, count(*)::BIGINT AS total_rows, count_if((national_id IS NOT NULL AND coalesce(length(national_id) < 11 OR length(national_id) > 11, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((national_id IS NOT NULL AND coalesce(length(national_id) < 11 OR length(national_id) > 11, false))) / count(*) END AS violation_pct, CASE WHEN count_if((national_id IS NOT NULL AND coalesce(length(national_id) < 11 OR length(national_id) > 11, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(min(length(national_id)) AS INTEGER) AS observed_min, CAST(max(length(national_id)) AS INTEGER) AS observed_max
FROM persons
UNION ALL
SELECT 'accounts' AS table_name, 'branch_code' AS column_name, count(*)::BIGINT AS total_rows, count_if((branch_code IS NOT NULL AND coalesce(length(branch_code) < 4 OR length(branch_code) > 4, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((branch_code IS NOT NULL AND coalesce(length(branch_code) < 4 OR length(branch_code) > 4, false))) / count(*) END AS violation_pct, CASE WHEN count_if((branch_code IS NOT NULL AND coalesce(length(branch_code) < 4 OR length(branch_code) > 4, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(min(length(branch_code)) AS INTEGER) AS observed_min, CAST(max(length(branch_code)) AS INTEGER) AS observed_max
FROM accounts
UNION ALL
SELECT 'transfers' AS table_name, 'description' AS column_name, count(*)::BIGINT AS total_rows, count_if((description IS NOT NULL AND coalesce(length(description) < 1 OR length(description) > 200, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((description IS NOT NULL AND coalesce(length(description) < 1 OR length(description) > 200, false))) / count(*) END AS violation_pct, CASE WHEN count_if((description IS NOT NULL AND coalesce(length(description) < 1 OR length(description) > 200, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(min(length(description)) AS INTEGER) AS observed_min, CAST(max(length(description)) AS INTEGER) AS observed_max
FROM transfers
