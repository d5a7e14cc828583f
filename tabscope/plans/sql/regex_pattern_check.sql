SELECT 'accounts' AS table_name, 'iban' AS column_name, count(*)::BIGINT AS total_rows, count_if((iban IS NOT NULL AND coalesce(NOT regexp_matches(iban, '^TR[0-9]{24}$'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((iban IS NOT NULL AND coalesce(NOT regexp_matches(iban, '^TR[0-9]{24}$'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((iban IS NOT NULL AND coalesce(NOT regexp_matches(iban, '^TR[0-9]{24}$'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM accounts
UNION ALL
SELECT 'transfers' AS table_name, 'description' AS column_name, count(*)::BIGINT AS total_rows, count_if((description IS NOT NULL AND coalesce(NOT regexp_matches(description, 'REF[0-9]{8}'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((description IS NOT NULL AND coalesce(NOT regexp_matches(description, 'REF[0-9]{8}'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((description IS NOT NULL AND coalesce(NOT regexp_matches(description, 'REF[0-9]{8}'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM transfers
