SELECT 'persons' AS table_name, 'national_id' AS column_name, count(*)::BIGINT AS total_rows, count_if((national_id IS NOT NULL AND coalesce(regexp_matches(national_id, '[A-Za-z]'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((national_id IS NOT NULL AND coalesce(regexp_matches(national_id, '[A-Za-z]'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((national_id IS NOT NULL AND coalesce(regexp_matches(national_id, '[A-Za-z]'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'transfers' AS table_name, 'amount_text' AS column_name, count(*)::BIGINT AS total_rows, count_if((amount_text IS NOT NULL AND coalesce(regexp_matches(amount_text, '[A-Za-z]'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((amount_text IS NOT NULL AND coalesce(regexp_matches(amount_text, '[A-Za-z]'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((amount_text IS NOT NULL AND coalesce(regexp_matches(amount_text, '[A-Za-z]'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM transfers
UNION ALL
SELECT 'accounts' AS table_name, 'balance' AS column_name, count(*)::BIGINT AS total_rows, count_if(false)::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(false) / count(*) END AS violation_pct, CASE WHEN count_if(false) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'credit_limit' AS column_name, count(*)::BIGINT AS total_rows, count_if((credit_limit IS NOT NULL AND coalesce(isnan(credit_limit) OR isinf(credit_limit), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((credit_limit IS NOT NULL AND coalesce(isnan(credit_limit) OR isinf(credit_limit), false))) / count(*) END AS violation_pct, CASE WHEN count_if((credit_limit IS NOT NULL AND coalesce(isnan(credit_limit) OR isinf(credit_limit), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM accounts
