SELECT 'persons' AS table_name, 'birth_date_text' AS column_name, count(*)::BIGINT AS total_rows, count_if((birth_date_text IS NOT NULL AND coalesce(coalesce(CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y.%m.%d') AS DATE) END) IS NULL, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((birth_date_text IS NOT NULL AND coalesce(coalesce(CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y.%m.%d') AS DATE) END) IS NULL, false))) / count(*) END AS violation_pct, CASE WHEN count_if((birth_date_text IS NOT NULL AND coalesce(coalesce(CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y.%m.%d') AS DATE) END) IS NULL, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
UNION ALL
SELECT 'transfers' AS table_name, 'value_date_text' AS column_name, count(*)::BIGINT AS total_rows, count_if((value_date_text IS NOT NULL AND coalesce(coalesce(CASE WHEN regexp_matches(value_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN CAST(try_strptime(value_date_text, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_matches(value_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN CAST(try_strptime(value_date_text, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(value_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(value_date_text, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(value_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(value_date_text, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(value_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN CAST(try_strptime(value_date_text, '%Y.%m.%d') AS DATE) END) IS NULL, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((value_date_text IS NOT NULL AND coalesce(coalesce(CASE WHEN regexp_matches(value_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN CAST(try_strptime(value_date_text, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_matches(value_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN CAST(try_strptime(value_date_text, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(value_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(value_date_text, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(value_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(value_date_text, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(value_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN CAST(try_strptime(value_date_text, '%Y.%m.%d') AS DATE) END) IS NULL, false))) / count(*) END AS violation_pct, CASE WHEN count_if((value_date_text IS NOT NULL AND coalesce(coalesce(CASE WHEN regexp_matches(value_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN CAST(try_strptime(value_date_text, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_matches(value_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN CAST(try_strptime(value_date_text, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(value_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(value_date_text, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(value_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(value_date_text, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(value_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN CAST(try_strptime(value_date_text, '%Y.%m.%d') AS DATE) END) IS NULL, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM transfers
