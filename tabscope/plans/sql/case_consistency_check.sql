SELECT 'persons' AS table_name, 'first_name' AS column_name, count(*)::BIGINT AS total_rows, count_if((first_name IS NOT NULL AND coalesce(first_name <> upper(first_name), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((first_name IS NOT NULL AND coalesce(first_name <> upper(first_name), false))) / count(*) END AS violation_pct, CASE WHEN count_if((first_name IS NOT NULL AND coalesce(first_name <> upper(first_name), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'email' AS column_name, count(*)::BIGINT AS total_rows, count_if((email IS NOT NULL AND coalesce(email <> lower(email), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((email IS NOT NULL AND coalesce(email <> lower(email), false))) / count(*) END AS violation_pct, CASE WHEN count_if((email IS NOT NULL AND coalesce(email <> lower(email), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'transfers' AS table_name, 'channel' AS column_name, count(*)::BIGINT AS total_rows, count_if((channel IS NOT NULL AND coalesce(channel <> upper(channel), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((channel IS NOT NULL AND coalesce(channel <> upper(channel), false))) / count(*) END AS violation_pct, CASE WHEN count_if((channel IS NOT NULL AND coalesce(channel <> upper(channel), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM transfers
