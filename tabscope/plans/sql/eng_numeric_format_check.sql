SELECT 'transfers' AS table_name, 'amount_text' AS column_name, count(*)::BIGINT AS total_rows, count_if((amount_text IS NOT NULL AND coalesce(contains(CAST(amount_text AS VARCHAR), ','), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((amount_text IS NOT NULL AND coalesce(contains(CAST(amount_text AS VARCHAR), ','), false))) / count(*) END AS violation_pct, CASE WHEN count_if((amount_text IS NOT NULL AND coalesce(contains(CAST(amount_text AS VARCHAR), ','), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM transfers
UNION ALL
SELECT 'persons' AS table_name, 'income_text' AS column_name, count(*)::BIGINT AS total_rows, count_if((income_text IS NOT NULL AND coalesce(contains(CAST(income_text AS VARCHAR), ','), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((income_text IS NOT NULL AND coalesce(contains(CAST(income_text AS VARCHAR), ','), false))) / count(*) END AS violation_pct, CASE WHEN count_if((income_text IS NOT NULL AND coalesce(contains(CAST(income_text AS VARCHAR), ','), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'accounts' AS table_name, 'balance' AS column_name, count(*)::BIGINT AS total_rows, count_if((balance IS NOT NULL AND coalesce(contains(CAST(balance AS VARCHAR), ','), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((balance IS NOT NULL AND coalesce(contains(CAST(balance AS VARCHAR), ','), false))) / count(*) END AS violation_pct, CASE WHEN count_if((balance IS NOT NULL AND coalesce(contains(CAST(balance AS VARCHAR), ','), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM accounts
