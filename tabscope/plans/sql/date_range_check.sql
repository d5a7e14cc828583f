SELECT 'transfers' AS table_name, 'booked_at' AS column_name, count(*)::BIGINT AS total_rows, count_if((booked_at IS NOT NULL AND coalesce(booked_at < TIMESTAMP '2022-01-01 00:00:00' OR booked_at > TIMESTAMP '2024-12-31 00:00:00', false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((booked_at IS NOT NULL AND coalesce(booked_at < TIMESTAMP '2022-01-01 00:00:00' OR booked_at > TIMESTAMP '2024-12-31 00:00:00', false))) / count(*) END AS violation_pct, CASE WHEN count_if((booked_at IS NOT NULL AND coalesce(booked_at < TIMESTAMP '2022-01-01 00:00:00' OR booked_at > TIMESTAMP '2024-12-31 00:00:00', false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM transfers
UNION ALL
SELECT 'persons' AS table_name, 'created_at' AS column_name, count(*)::BIGINT AS total_rows, count_if((created_at IS NOT NULL AND coalesce(created_at < TIMESTAMP '2010-01-01 00:00:00' OR created_at > TIMESTAMP '2024-12-31 00:00:00', false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((created_at IS NOT NULL AND coalesce(created_at < TIMESTAMP '2010-01-01 00:00:00' OR created_at > TIMESTAMP '2024-12-31 00:00:00', false))) / count(*) END AS violation_pct, CASE WHEN count_if((created_at IS NOT NULL AND coalesce(created_at < TIMESTAMP '2010-01-01 00:00:00' OR created_at > TIMESTAMP '2024-12-31 00:00:00', false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'registered_on' AS column_name, count(*)::BIGINT AS total_rows, count_if((registered_on IS NOT NULL AND coalesce(registered_on < DATE '2010-01-01' OR registered_on > DATE '2024-12-31', false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((registered_on IS NOT NULL AND coalesce(registered_on < DATE '2010-01-01' OR registered_on > DATE '2024-12-31', false))) / count(*) END AS violation_pct, CASE WHEN count_if((registered_on IS NOT NULL AND coalesce(registered_on < DATE '2010-01-01' OR registered_on > DATE '2024-12-31', false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
