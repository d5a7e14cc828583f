SELECT 'income_text' AS column_name, count(*)::BIGINT AS total_rows, count_if(income_text IS NULL)::BIGINT AS null_count, count_if(contains(income_text, ','))::BIGINT AS comma_count, count_if(NOT contains(income_text, ','))::BIGINT AS no_comma_count, CASE WHEN count_if(contains(income_text, ',')) = 0 THEN 'PASS' ELSE 'FAIL' END AS eng_status, CASE WHEN count_if(NOT contains(income_text, ',')) = 0 THEN 'PASS' ELSE 'FAIL' END AS tr_status FROM persons
UNION ALL
SELECT 'amount_text' AS column_name, count(*)::BIGINT AS total_rows, count_if(amount_text IS NULL)::BIGINT AS null_count, count_if(contains(amount_text, ','))::BIGINT AS comma_count, count_if(NOT contains(amount_text, ','))::BIGINT AS no_comma_count, CASE WHEN count_if(contains(amount_text, ',')) = 0 THEN 'PASS' ELSE 'FAIL' END AS eng_status, CASE WHEN count_if(NOT contains(amount_text, ',')) = 0 THEN 'PASS' ELSE 'FAIL' END AS tr_status FROM transfers
