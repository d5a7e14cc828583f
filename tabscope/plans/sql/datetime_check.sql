SELECT 'accounts' AS table_name, 'opened_at_text' AS column_name, count(*)::BIGINT AS total_rows, count_if((opened_at_text IS NOT NULL AND coalesce(NOT (regexp_matches(opened_at_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND try_strptime(opened_at_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((opened_at_text IS NOT NULL AND coalesce(NOT (regexp_matches(opened_at_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND try_strptime(opened_at_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false))) / count(*) END AS violation_pct, CASE WHEN count_if((opened_at_text IS NOT NULL AND coalesce(NOT (regexp_matches(opened_at_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND try_strptime(opened_at_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM accounts
