SELECT 'persons' AS table_name, 'person_id' AS column_name, tot AS total_rows, rep AS violation_count,
  CASE WHEN tot > 0 THEN 100.0::DOUBLE * rep / tot END AS violation_pct,
  CASE WHEN dc = tot THEN 'PASS' ELSE 'FAIL' END AS status, dc AS distinct_count,
  CASE WHEN tot > 0 THEN 100.0::DOUBLE * dc / tot END AS distinct_pct
FROM (SELECT (SELECT count(*) FROM persons)::BIGINT AS tot,
             (SELECT count(DISTINCT person_id) FROM persons)::BIGINT AS dc,
             (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM persons WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1))::BIGINT AS rep)
UNION ALL
SELECT 'persons' AS table_name, 'national_id' AS column_name, tot AS total_rows, rep AS violation_count,
  CASE WHEN tot > 0 THEN 100.0::DOUBLE * rep / tot END AS violation_pct,
  CASE WHEN dc = tot THEN 'PASS' ELSE 'FAIL' END AS status, dc AS distinct_count,
  CASE WHEN tot > 0 THEN 100.0::DOUBLE * dc / tot END AS distinct_pct
FROM (SELECT (SELECT count(*) FROM persons)::BIGINT AS tot,
             (SELECT count(DISTINCT national_id) FROM persons)::BIGINT AS dc,
             (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM persons WHERE national_id IS NOT NULL GROUP BY national_id HAVING count(*) > 1))::BIGINT AS rep)
UNION ALL
SELECT 'accounts' AS table_name, 'iban' AS column_name, tot AS total_rows, rep AS violation_count,
  CASE WHEN tot > 0 THEN 100.0::DOUBLE * rep / tot END AS violation_pct,
  CASE WHEN dc = tot THEN 'PASS' ELSE 'FAIL' END AS status, dc AS distinct_count,
  CASE WHEN tot > 0 THEN 100.0::DOUBLE * dc / tot END AS distinct_pct
FROM (SELECT (SELECT count(*) FROM accounts)::BIGINT AS tot,
             (SELECT count(DISTINCT iban) FROM accounts)::BIGINT AS dc,
             (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM accounts WHERE iban IS NOT NULL GROUP BY iban HAVING count(*) > 1))::BIGINT AS rep)
UNION ALL
SELECT 'transfers' AS table_name, 'transfer_id' AS column_name, tot AS total_rows, rep AS violation_count,
  CASE WHEN tot > 0 THEN 100.0::DOUBLE * rep / tot END AS violation_pct,
  CASE WHEN dc = tot THEN 'PASS' ELSE 'FAIL' END AS status, dc AS distinct_count,
  CASE WHEN tot > 0 THEN 100.0::DOUBLE * dc / tot END AS distinct_pct
FROM (SELECT (SELECT count(*) FROM transfers)::BIGINT AS tot,
             (SELECT count(DISTINCT transfer_id) FROM transfers)::BIGINT AS dc,
             (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM transfers WHERE transfer_id IS NOT NULL GROUP BY transfer_id HAVING count(*) > 1))::BIGINT AS rep)
