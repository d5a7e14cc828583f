SELECT 'persons' AS table_name, 'registered_on' AS column_name, count(*)::BIGINT AS total_rows, count_if((registered_on IS NOT NULL AND coalesce(registered_on > DATE '2025-01-01', false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((registered_on IS NOT NULL AND coalesce(registered_on > DATE '2025-01-01', false))) / count(*) END AS violation_pct, CASE WHEN count_if((registered_on IS NOT NULL AND coalesce(registered_on > DATE '2025-01-01', false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'accounts' AS table_name, 'opened_on' AS column_name, count(*)::BIGINT AS total_rows, count_if((opened_on IS NOT NULL AND coalesce(opened_on > DATE '2025-01-01', false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((opened_on IS NOT NULL AND coalesce(opened_on > DATE '2025-01-01', false))) / count(*) END AS violation_pct, CASE WHEN count_if((opened_on IS NOT NULL AND coalesce(opened_on > DATE '2025-01-01', false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM accounts
UNION ALL
SELECT 'transfers' AS table_name, 'booked_at' AS column_name, count(*)::BIGINT AS total_rows, count_if((booked_at IS NOT NULL AND coalesce(booked_at > TIMESTAMP '2024-12-31 00:00:00', false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((booked_at IS NOT NULL AND coalesce(booked_at > TIMESTAMP '2024-12-31 00:00:00', false))) / count(*) END AS violation_pct, CASE WHEN count_if((booked_at IS NOT NULL AND coalesce(booked_at > TIMESTAMP '2024-12-31 00:00:00', false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM transfers
