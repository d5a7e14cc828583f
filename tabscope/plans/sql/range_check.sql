SELECT 'persons' AS table_name, 'risk_score' AS column_name, count(*)::BIGINT AS total_rows, count_if((risk_score IS NOT NULL AND coalesce(isnan(CAST(risk_score AS DOUBLE)) OR CAST(risk_score AS DOUBLE) < 0 OR CAST(risk_score AS DOUBLE) > 100, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((risk_score IS NOT NULL AND coalesce(isnan(CAST(risk_score AS DOUBLE)) OR CAST(risk_score AS DOUBLE) < 0 OR CAST(risk_score AS DOUBLE) > 100, false))) / count(*) END AS violation_pct, CASE WHEN count_if((risk_score IS NOT NULL AND coalesce(isnan(CAST(risk_score AS DOUBLE)) OR CAST(risk_score AS DOUBLE) < 0 OR CAST(risk_score AS DOUBLE) > 100, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, min(CAST(risk_score AS DOUBLE)) AS observed_min, max(CAST(risk_score AS DOUBLE)) AS observed_max, max(CAST(risk_score AS DOUBLE)) - min(CAST(risk_score AS DOUBLE)) AS observed_range
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'monthly_income' AS column_name, count(*)::BIGINT AS total_rows, count_if((monthly_income IS NOT NULL AND coalesce(isnan(CAST(monthly_income AS DOUBLE)) OR CAST(monthly_income AS DOUBLE) < 0 OR CAST(monthly_income AS DOUBLE) > 1000000, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((monthly_income IS NOT NULL AND coalesce(isnan(CAST(monthly_income AS DOUBLE)) OR CAST(monthly_income AS DOUBLE) < 0 OR CAST(monthly_income AS DOUBLE) > 1000000, false))) / count(*) END AS violation_pct, CASE WHEN count_if((monthly_income IS NOT NULL AND coalesce(isnan(CAST(monthly_income AS DOUBLE)) OR CAST(monthly_income AS DOUBLE) < 0 OR CAST(monthly_income AS DOUBLE) > 1000000, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, min(CAST(monthly_income AS DOUBLE)) AS observed_min, max(CAST(monthly_income AS DOUBLE)) AS observed_max, max(CAST(monthly_income AS DOUBLE)) - min(CAST(monthly_income AS DOUBLE)) AS observed_range
FROM persons
UNION ALL
SELECT 'accounts' AS table_name, 'credit_limit' AS column_name, count(*)::BIGINT AS total_rows, count_if((credit_limit IS NOT NULL AND coalesce(isnan(CAST(credit_limit AS DOUBLE)) OR CAST(credit_limit AS DOUBLE) < 0 OR CAST(credit_limit AS DOUBLE) > 250000, false)))::BIGINT AS violation_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if((credit_limit IS NOT NULL AND coalesce(isnan(CAST(credit_limit AS DOUBLE)) OR CAST(credit_limit AS DOUBLE) < 0 OR CAST(credit_limit AS DOUBLE) > 250000, false))) / count(*) END AS violation_pct, CASE WHEN count_if((credit_limit IS NOT NULL AND coalesce(isnan(CAST(credit_limit AS DOUBLE)) OR CAST(credit_limit AS DOUBLE) < 0 OR CAST(credit_limit AS DOUBLE) > 250000, false))) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, min(CAST(credit_limit AS DOUBLE)) AS observed_min, max(CAST(credit_limit AS DOUBLE)) AS observed_max, max(CAST(credit_limit AS DOUBLE)) - min(CAST(credit_limit AS DOUBLE)) AS observed_range
FROM accounts
