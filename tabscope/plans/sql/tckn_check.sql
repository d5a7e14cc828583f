SELECT 'persons' AS table_name, 'national_id' AS column_name, count(*)::BIGINT AS total_rows, count_if((national_id IS NOT NULL AND coalesce(NOT (CASE WHEN regexp_matches(national_id, '^[1-9][0-9]{10}$') THEN (((7*(CAST(substr(national_id, 1, 1) AS INTEGER)+CAST(substr(national_id, 3, 1) AS INTEGER)+CAST(substr(national_id, 5, 1) AS INTEGER)+CAST(substr(national_id, 7, 1) AS INTEGER)+CAST(substr(national_id, 9, 1) AS INTEGER)) - (CAST(substr(national_id, 2, 1) AS INTEGER)+CAST(substr(national_id, 4, 1) AS INTEGER)+CAST(substr(national_id, 6, 1) AS INTEGER)+CAST(substr(national_id, 8, 1) AS INTEGER))) % 10 + 10) % 10 = CAST(substr(national_id, 10, 1) AS INTEGER) AND ((CAST(substr(national_id, 1, 1) AS INTEGER)+CAST(substr(national_id, 2, 1) AS INTEGER)+CAST(substr(national_id, 3, 1) AS INTEGER)+CAST(substr(national_id, 4, 1) AS INTEGER)+CAST(substr(national_id, 5, 1) AS INTEGER)+CAST(substr(national_id, 6, 1) AS INTEGER)+CAST(substr(national_id, 7, 1) AS INTEGER)+CAST(substr(national_id, 8, 1) AS INTEGER)+CAST(substr(national_id, 9, 1) AS INTEGER)+CAST(substr(national_id, 10, 1) AS INTEGER)) % 10) = CAST(substr(national_id, 11, 1) AS INTEGER)) ELSE false END), false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((national_id IS NOT NULL AND coalesce(NOT (CASE WHEN regexp_matches(national_id, '^[1-9][0-9]{10}$') THEN (((7*(CAST(substr(national_id, 1, 1) AS INTEGER)+CAST(substr(national_id, 3, 1) AS INTEGER)+CAST(substr(national_id, 5, 1) AS INTEGER)+CAST(substr(national_id, 7, 1) AS INTEGER)+CAST(substr(national_id, 9, 1) AS INTEGER)) - (CAST(substr(national_id, 2, 1) AS INTEGER)+CAST(substr(national_id, 4, 1) AS INTEGER)+CAST(substr(national_id, 6, 1) AS INTEGER)+CAST(substr(national_id, 8, 1) AS INTEGER))) % 10 + 10) % 10 = CAST(substr(national_id, 10, 1) AS INTEGER) AND ((CAST(substr(national_id, 1, 1) AS INTEGER)+CAST(substr(national_id, 2, 1) AS INTEGER)+CAST(substr(national_id, 3, 1) AS INTEGER)+CAST(substr(national_id, 4, 1) AS INTEGER)+CAST(substr(national_id, 5, 1) AS INTEGER)+CAST(substr(national_id, 6, 1) AS INTEGER)+CAST(substr(national_id, 7, 1) AS INTEGER)+CAST(substr(national_id, 8, 1) AS INTEGER)+CAST(substr(national_id, 9, 1) AS INTEGER)+CAST(substr(national_id, 10, 1) AS INTEGER)) % 10) = CAST(substr(national_id, 11, 1) AS INTEGER)) ELSE false END), false))) / count(*) END AS violation_pct, CASE WHEN count_if((national_id IS NOT NULL AND coalesce(NOT (CASE WHEN regexp_matches(national_id, '^[1-9][0-9]{10}$') THEN (((7*(CAST(substr(national_id, 1, 1) AS INTEGER)+CAST(substr(national_id, 3, 1) AS INTEGER)+CAST(substr(national_id, 5, 1) AS INTEGER)+CAST(substr(national_id, 7, 1) AS INTEGER)+CAST(substr(national_id, 9, 1) AS INTEGER)) - (CAST(substr(national_id, 2, 1) AS INTEGER)+CAST(substr(national_id, 4, 1) AS INTEGER)+CAST(substr(national_id, 6, 1) AS INTEGER)+CAST(substr(national_id, 8, 1) AS INTEGER))) % 10 + 10) % 10 = CAST(substr(national_id, 10, 1) AS INTEGER) AND ((CAST(substr(national_id, 1, 1) AS INTEGER)+CAST(substr(national_id, 2, 1) AS INTEGER)+CAST(substr(national_id, 3, 1) AS INTEGER)+CAST(substr(national_id, 4, 1) AS INTEGER)+CAST(substr(national_id, 5, 1) AS INTEGER)+CAST(substr(national_id, 6, 1) AS INTEGER)+CAST(substr(national_id, 7, 1) AS INTEGER)+CAST(substr(national_id, 8, 1) AS INTEGER)+CAST(substr(national_id, 9, 1) AS INTEGER)+CAST(substr(national_id, 10, 1) AS INTEGER)) % 10) = CAST(substr(national_id, 11, 1) AS INTEGER)) ELSE false END), false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM persons
