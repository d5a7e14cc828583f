SELECT 'l_orderkey' AS column_name, 'null_check' AS check_name, count(*)::BIGINT AS total_rows,
  count_if(l_orderkey IS NULL)::BIGINT AS violation_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(l_orderkey IS NULL) / count(*) END AS violation_pct,
  CASE WHEN count_if(l_orderkey IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
  NULL::DOUBLE AS observed_min, NULL::DOUBLE AS observed_max, NULL::DOUBLE AS observed_range, NULL::BIGINT AS conforming_count
FROM lineitem
UNION ALL
SELECT 'l_quantity', 'range_check', count(*)::BIGINT,
  count_if(l_quantity < 1 OR l_quantity > 45)::BIGINT,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(l_quantity < 1 OR l_quantity > 45) / count(*) END,
  CASE WHEN count_if(l_quantity < 1 OR l_quantity > 45) = 0 THEN 'PASS' ELSE 'FAIL' END,
  min(l_quantity)::DOUBLE, max(l_quantity)::DOUBLE, (max(l_quantity) - min(l_quantity))::DOUBLE, NULL::BIGINT
FROM lineitem
UNION ALL
SELECT 'l_returnflag', 'allowed_values', count(*)::BIGINT,
  count_if(l_returnflag NOT IN ('A', 'N'))::BIGINT,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(l_returnflag NOT IN ('A', 'N')) / count(*) END,
  CASE WHEN count_if(l_returnflag NOT IN ('A', 'N')) = 0 THEN 'PASS' ELSE 'FAIL' END,
  NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count_if(l_returnflag IN ('A', 'N'))::BIGINT
FROM lineitem
