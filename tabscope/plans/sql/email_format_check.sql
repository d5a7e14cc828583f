SELECT 'persons' AS table_name, 'email' AS column_name, count(*)::BIGINT AS total_rows, count_if((email IS NOT NULL AND coalesce(NOT regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((email IS NOT NULL AND coalesce(NOT regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((email IS NOT NULL AND coalesce(NOT regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'branches' AS table_name, 'contact_email' AS column_name, count(*)::BIGINT AS total_rows, count_if((contact_email IS NOT NULL AND coalesce(NOT regexp_matches(contact_email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((contact_email IS NOT NULL AND coalesce(NOT regexp_matches(contact_email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((contact_email IS NOT NULL AND coalesce(NOT regexp_matches(contact_email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM branches
