SELECT 'persons' AS table_name, 'gender' AS column_name, count(*)::BIGINT AS total_rows, count_if((gender IS NOT NULL AND coalesce(gender NOT IN ('E', 'K'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((gender IS NOT NULL AND coalesce(gender NOT IN ('E', 'K'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((gender IS NOT NULL AND coalesce(gender NOT IN ('E', 'K'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, count_if(gender IN ('E', 'K'))::BIGINT AS conforming_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'status' AS column_name, count(*)::BIGINT AS total_rows, count_if((status IS NOT NULL AND coalesce(status NOT IN ('ACTIVE', 'PASSIVE', 'CLOSED'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((status IS NOT NULL AND coalesce(status NOT IN ('ACTIVE', 'PASSIVE', 'CLOSED'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((status IS NOT NULL AND coalesce(status NOT IN ('ACTIVE', 'PASSIVE', 'CLOSED'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, count_if(status IN ('ACTIVE', 'PASSIVE', 'CLOSED'))::BIGINT AS conforming_count
FROM persons
UNION ALL
SELECT 'accounts' AS table_name, 'currency' AS column_name, count(*)::BIGINT AS total_rows, count_if((currency IS NOT NULL AND coalesce(currency NOT IN ('TRY', 'USD', 'EUR', 'XAU'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((currency IS NOT NULL AND coalesce(currency NOT IN ('TRY', 'USD', 'EUR', 'XAU'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((currency IS NOT NULL AND coalesce(currency NOT IN ('TRY', 'USD', 'EUR', 'XAU'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, count_if(currency IN ('TRY', 'USD', 'EUR', 'XAU'))::BIGINT AS conforming_count
FROM accounts
UNION ALL
SELECT 'transfers' AS table_name, 'channel' AS column_name, count(*)::BIGINT AS total_rows, count_if((channel IS NOT NULL AND coalesce(channel NOT IN ('MOBILE', 'WEB', 'BRANCH', 'ATM', 'API'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((channel IS NOT NULL AND coalesce(channel NOT IN ('MOBILE', 'WEB', 'BRANCH', 'ATM', 'API'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((channel IS NOT NULL AND coalesce(channel NOT IN ('MOBILE', 'WEB', 'BRANCH', 'ATM', 'API'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, count_if(channel IN ('MOBILE', 'WEB', 'BRANCH', 'ATM', 'API'))::BIGINT AS conforming_count
FROM transfers
