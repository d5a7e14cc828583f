SELECT 'national_id' AS column_name, 'null_check' AS check_name, count(*)::BIGINT AS total_rows, count_if(national_id IS NULL)::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(national_id IS NULL) / count(*) END AS violation_pct, CASE WHEN count_if(national_id IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, NULL::BIGINT AS distinct_count, NULL::DOUBLE AS distinct_pct, NULL::DOUBLE AS observed_min, NULL::DOUBLE AS observed_max, NULL::DOUBLE AS observed_range, NULL::BIGINT AS conforming_count, NULL::VARCHAR AS message FROM persons
UNION ALL
SELECT 'national_id' AS column_name, 'distinct_check' AS check_name, tot AS total_rows, rep AS violation_count,
  CASE WHEN tot > 0 THEN 100.0::DOUBLE * rep / tot END AS violation_pct, CASE WHEN dc = tot THEN 'PASS' ELSE 'FAIL' END AS status,
  dc AS distinct_count, CASE WHEN tot > 0 THEN 100.0::DOUBLE * dc / tot END AS distinct_pct,
  NULL::DOUBLE AS observed_min, NULL::DOUBLE AS observed_max, NULL::DOUBLE AS observed_range, NULL::BIGINT AS conforming_count, NULL::VARCHAR AS message
FROM (SELECT (SELECT count(*) FROM persons)::BIGINT AS tot, (SELECT count(DISTINCT national_id) FROM persons)::BIGINT AS dc,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM persons WHERE national_id IS NOT NULL GROUP BY national_id HAVING count(*) > 1))::BIGINT AS rep)
UNION ALL
SELECT 'national_id' AS column_name, 'tckn_check' AS check_name, count(*)::BIGINT AS total_rows, count_if((national_id IS NOT NULL AND coalesce(NOT (CASE WHEN regexp_matches(national_id, '^[1-9][0-9]{10}$') THEN (((7*(CAST(substr(national_id, 1, 1) AS INTEGER)+CAST(substr(national_id, 3, 1) AS INTEGER)+CAST(substr(national_id, 5, 1) AS INTEGER)+CAST(substr(national_id, 7, 1) AS INTEGER)+CAST(substr(national_id, 9, 1) AS INTEGER)) - (CAST(substr(national_id, 2, 1) AS INTEGER)+CAST(substr(national_id, 4, 1) AS INTEGER)+CAST(substr(national_id, 6, 1) AS INTEGER)+CAST(substr(national_id, 8, 1) AS INTEGER))) % 10 + 10) % 10 = CAST(substr(national_id, 10, 1) AS INTEGER) AND ((CAST(substr(national_id, 1, 1) AS INTEGER)+CAST(substr(national_id, 2, 1) AS INTEGER)+CAST(substr(national_id, 3, 1) AS INTEGER)+CAST(substr(national_id, 4, 1) AS INTEGER)+CAST(substr(national_id, 5, 1) AS INTEGER)+CAST(substr(national_id, 6, 1) AS INTEGER)+CAST(substr(national_id, 7, 1) AS INTEGER)+CAST(substr(national_id, 8, 1) AS INTEGER)+CAST(substr(national_id, 9, 1) AS INTEGER)+CAST(substr(national_id, 10, 1) AS INTEGER)) % 10) = CAST(substr(national_id, 11, 1) AS INTEGER)) ELSE false END), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((national_id IS NOT NULL AND coalesce(NOT (CASE WHEN regexp_matches(national_id, '^[1-9][0-9]{10}$') THEN (((7*(CAST(substr(national_id, 1, 1) AS INTEGER)+CAST(substr(national_id, 3, 1) AS INTEGER)+CAST(substr(national_id, 5, 1) AS INTEGER)+CAST(substr(national_id, 7, 1) AS INTEGER)+CAST(substr(national_id, 9, 1) AS INTEGER)) - (CAST(substr(national_id, 2, 1) AS INTEGER)+CAST(substr(national_id, 4, 1) AS INTEGER)+CAST(substr(national_id, 6, 1) AS INTEGER)+CAST(substr(national_id, 8, 1) AS INTEGER))) % 10 + 10) % 10 = CAST(substr(national_id, 10, 1) AS INTEGER) AND ((CAST(substr(national_id, 1, 1) AS INTEGER)+CAST(substr(national_id, 2, 1) AS INTEGER)+CAST(substr(national_id, 3, 1) AS INTEGER)+CAST(substr(national_id, 4, 1) AS INTEGER)+CAST(substr(national_id, 5, 1) AS INTEGER)+CAST(substr(national_id, 6, 1) AS INTEGER)+CAST(substr(national_id, 7, 1) AS INTEGER)+CAST(substr(national_id, 8, 1) AS INTEGER)+CAST(substr(national_id, 9, 1) AS INTEGER)+CAST(substr(national_id, 10, 1) AS INTEGER)) % 10) = CAST(substr(national_id, 11, 1) AS INTEGER)) ELSE false END), false))) / count(*) END AS violation_pct, CASE WHEN count_if((national_id IS NOT NULL AND coalesce(NOT (CASE WHEN regexp_matches(national_id, '^[1-9][0-9]{10}$') THEN (((7*(CAST(substr(national_id, 1, 1) AS INTEGER)+CAST(substr(national_id, 3, 1) AS INTEGER)+CAST(substr(national_id, 5, 1) AS INTEGER)+CAST(substr(national_id, 7, 1) AS INTEGER)+CAST(substr(national_id, 9, 1) AS INTEGER)) - (CAST(substr(national_id, 2, 1) AS INTEGER)+CAST(substr(national_id, 4, 1) AS INTEGER)+CAST(substr(national_id, 6, 1) AS INTEGER)+CAST(substr(national_id, 8, 1) AS INTEGER))) % 10 + 10) % 10 = CAST(substr(national_id, 10, 1) AS INTEGER) AND ((CAST(substr(national_id, 1, 1) AS INTEGER)+CAST(substr(national_id, 2, 1) AS INTEGER)+CAST(substr(national_id, 3, 1) AS INTEGER)+CAST(substr(national_id, 4, 1) AS INTEGER)+CAST(substr(national_id, 5, 1) AS INTEGER)+CAST(substr(national_id, 6, 1) AS INTEGER)+CAST(substr(national_id, 7, 1) AS INTEGER)+CAST(substr(national_id, 8, 1) AS INTEGER)+CAST(substr(national_id, 9, 1) AS INTEGER)+CAST(substr(national_id, 10, 1) AS INTEGER)) % 10) = CAST(substr(national_id, 11, 1) AS INTEGER)) ELSE false END), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, NULL::BIGINT AS distinct_count, NULL::DOUBLE AS distinct_pct, NULL::DOUBLE AS observed_min, NULL::DOUBLE AS observed_max, NULL::DOUBLE AS observed_range, NULL::BIGINT AS conforming_count, NULL::VARCHAR AS message FROM persons
UNION ALL
SELECT 'email' AS column_name, 'email_format' AS check_name, count(*)::BIGINT AS total_rows, count_if((email IS NOT NULL AND coalesce(NOT regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((email IS NOT NULL AND coalesce(NOT regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((email IS NOT NULL AND coalesce(NOT regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, NULL::BIGINT AS distinct_count, NULL::DOUBLE AS distinct_pct, NULL::DOUBLE AS observed_min, NULL::DOUBLE AS observed_max, NULL::DOUBLE AS observed_range, NULL::BIGINT AS conforming_count, NULL::VARCHAR AS message FROM persons
UNION ALL
SELECT 'gender' AS column_name, 'allowed_values' AS check_name, count(*)::BIGINT AS total_rows, count_if((gender IS NOT NULL AND coalesce(gender NOT IN ('E', 'K'), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((gender IS NOT NULL AND coalesce(gender NOT IN ('E', 'K'), false))) / count(*) END AS violation_pct, CASE WHEN count_if((gender IS NOT NULL AND coalesce(gender NOT IN ('E', 'K'), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, NULL::BIGINT AS distinct_count, NULL::DOUBLE AS distinct_pct, NULL::DOUBLE AS observed_min, NULL::DOUBLE AS observed_max, NULL::DOUBLE AS observed_range, count_if(gender IN ('E', 'K'))::BIGINT AS conforming_count, NULL::VARCHAR AS message FROM persons
UNION ALL
SELECT 'risk_score' AS column_name, 'range_check' AS check_name, count(*)::BIGINT AS total_rows, count_if((risk_score IS NOT NULL AND coalesce(risk_score < 0 OR risk_score > 100, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((risk_score IS NOT NULL AND coalesce(risk_score < 0 OR risk_score > 100, false))) / count(*) END AS violation_pct, CASE WHEN count_if((risk_score IS NOT NULL AND coalesce(risk_score < 0 OR risk_score > 100, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, NULL::BIGINT AS distinct_count, NULL::DOUBLE AS distinct_pct, min(risk_score)::DOUBLE AS observed_min, max(risk_score)::DOUBLE AS observed_max, (max(risk_score) - min(risk_score))::DOUBLE AS observed_range, NULL::BIGINT AS conforming_count, NULL::VARCHAR AS message FROM persons
UNION ALL
SELECT 'birth_date_text' AS column_name, 'date_check' AS check_name, count(*)::BIGINT AS total_rows, count_if((birth_date_text IS NOT NULL AND coalesce(coalesce(CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y.%m.%d') AS DATE) END) IS NULL, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((birth_date_text IS NOT NULL AND coalesce(coalesce(CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y.%m.%d') AS DATE) END) IS NULL, false))) / count(*) END AS violation_pct, CASE WHEN count_if((birth_date_text IS NOT NULL AND coalesce(coalesce(CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y.%m.%d') AS DATE) END) IS NULL, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, NULL::BIGINT AS distinct_count, NULL::DOUBLE AS distinct_pct, NULL::DOUBLE AS observed_min, NULL::DOUBLE AS observed_max, NULL::DOUBLE AS observed_range, NULL::BIGINT AS conforming_count, NULL::VARCHAR AS message FROM persons
UNION ALL
SELECT 'first_name' AS column_name, 'case_consistency' AS check_name, count(*)::BIGINT AS total_rows, count_if((first_name IS NOT NULL AND coalesce(first_name <> upper(first_name), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((first_name IS NOT NULL AND coalesce(first_name <> upper(first_name), false))) / count(*) END AS violation_pct, CASE WHEN count_if((first_name IS NOT NULL AND coalesce(first_name <> upper(first_name), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, NULL::BIGINT AS distinct_count, NULL::DOUBLE AS distinct_pct, NULL::DOUBLE AS observed_min, NULL::DOUBLE AS observed_max, NULL::DOUBLE AS observed_range, NULL::BIGINT AS conforming_count, NULL::VARCHAR AS message FROM persons
UNION ALL
SELECT 'is_employee' AS column_name, 'range_check' AS check_name, NULL::BIGINT AS total_rows, NULL::BIGINT AS violation_count, NULL::DOUBLE AS violation_pct, 'ERROR' AS status, NULL::BIGINT AS distinct_count, NULL::DOUBLE AS distinct_pct, NULL::DOUBLE AS observed_min, NULL::DOUBLE AS observed_max, NULL::DOUBLE AS observed_range, NULL::BIGINT AS conforming_count, 'range_check does not apply to a boolean column' AS message
UNION ALL
SELECT 'nickname' AS column_name, 'null_check' AS check_name, NULL::BIGINT AS total_rows, NULL::BIGINT AS violation_count, NULL::DOUBLE AS violation_pct, 'ERROR' AS status, NULL::BIGINT AS distinct_count, NULL::DOUBLE AS distinct_pct, NULL::DOUBLE AS observed_min, NULL::DOUBLE AS observed_max, NULL::DOUBLE AS observed_range, NULL::BIGINT AS conforming_count, 'column ''nickname'' not found' AS message
