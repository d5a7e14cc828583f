SELECT 'birth_date_text' AS column_name, CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN 'DD.MM.YYYY' WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN 'YYYY-MM-DD' WHEN regexp_matches(birth_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN 'MM/DD/YYYY' WHEN regexp_matches(birth_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN 'DD/MM/YYYY' WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN 'YYYY.MM.DD' ELSE 'Unknown' END AS format, count(*)::BIGINT AS count FROM persons WHERE birth_date_text IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'value_date_text' AS column_name, CASE WHEN regexp_matches(value_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN 'DD.MM.YYYY' WHEN regexp_matches(value_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN 'YYYY-MM-DD' WHEN regexp_matches(value_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN 'MM/DD/YYYY' WHEN regexp_matches(value_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN 'DD/MM/YYYY' WHEN regexp_matches(value_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN 'YYYY.MM.DD' ELSE 'Unknown' END AS format, count(*)::BIGINT AS count FROM transfers WHERE value_date_text IS NOT NULL GROUP BY 2
