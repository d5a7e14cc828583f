SELECT 'persons' AS table_name, 'created_at' AS column_name, count(*)::BIGINT AS total_rows, count_if((created_at IS NOT NULL AND updated_at IS NOT NULL AND created_at >= updated_at))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((created_at IS NOT NULL AND updated_at IS NOT NULL AND created_at >= updated_at)) / count(*) END AS violation_pct, CASE WHEN count_if((created_at IS NOT NULL AND updated_at IS NOT NULL AND created_at >= updated_at)) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, 'updated_at' AS end_column
FROM persons
UNION ALL
SELECT 'accounts' AS table_name, 'opened_on' AS column_name, count(*)::BIGINT AS total_rows, count_if((opened_on IS NOT NULL AND closed_on IS NOT NULL AND opened_on >= closed_on))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((opened_on IS NOT NULL AND closed_on IS NOT NULL AND opened_on >= closed_on)) / count(*) END AS violation_pct, CASE WHEN count_if((opened_on IS NOT NULL AND closed_on IS NOT NULL AND opened_on >= closed_on)) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, 'closed_on' AS end_column
FROM accounts
UNION ALL
SELECT 'branches' AS table_name, 'opened_on' AS column_name, count(*)::BIGINT AS total_rows, count_if((opened_on IS NOT NULL AND closed_on IS NOT NULL AND opened_on >= closed_on))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((opened_on IS NOT NULL AND closed_on IS NOT NULL AND opened_on >= closed_on)) / count(*) END AS violation_pct, CASE WHEN count_if((opened_on IS NOT NULL AND closed_on IS NOT NULL AND opened_on >= closed_on)) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, 'closed_on' AS end_column
FROM branches
