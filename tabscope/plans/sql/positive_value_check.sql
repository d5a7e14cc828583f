SELECT 'transfers' AS table_name, 'amount' AS column_name, count(*)::BIGINT AS total_rows, count_if((amount IS NOT NULL AND coalesce(amount <= 0, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((amount IS NOT NULL AND coalesce(amount <= 0, false))) / count(*) END AS violation_pct, CASE WHEN count_if((amount IS NOT NULL AND coalesce(amount <= 0, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM transfers
UNION ALL
SELECT 'accounts' AS table_name, 'balance' AS column_name, count(*)::BIGINT AS total_rows, count_if((balance IS NOT NULL AND coalesce(balance <= 0, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((balance IS NOT NULL AND coalesce(balance <= 0, false))) / count(*) END AS violation_pct, CASE WHEN count_if((balance IS NOT NULL AND coalesce(balance <= 0, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM accounts
UNION ALL
SELECT 'persons' AS table_name, 'monthly_income' AS column_name, count(*)::BIGINT AS total_rows, count_if((monthly_income IS NOT NULL AND coalesce(monthly_income < 0, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((monthly_income IS NOT NULL AND coalesce(monthly_income < 0, false))) / count(*) END AS violation_pct, CASE WHEN count_if((monthly_income IS NOT NULL AND coalesce(monthly_income < 0, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'transfers' AS table_name, 'fee' AS column_name, count(*)::BIGINT AS total_rows, count_if((fee IS NOT NULL AND coalesce(fee < 0, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((fee IS NOT NULL AND coalesce(fee < 0, false))) / count(*) END AS violation_pct, CASE WHEN count_if((fee IS NOT NULL AND coalesce(fee < 0, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM transfers
