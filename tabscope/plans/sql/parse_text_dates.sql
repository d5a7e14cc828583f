SELECT person_id, birth_date_text AS date_text, CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN 'DD.MM.YYYY' WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN 'YYYY-MM-DD' WHEN regexp_matches(birth_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN 'MM/DD/YYYY' WHEN regexp_matches(birth_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN 'DD/MM/YYYY' WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN 'YYYY.MM.DD' ELSE 'Unknown' END AS format, coalesce(CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y.%m.%d') AS DATE) END) IS NOT NULL AS is_valid, coalesce(CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}$') THEN CAST(try_strptime(birth_date_text, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '^[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]$') THEN CAST(try_strptime(birth_date_text, '%Y.%m.%d') AS DATE) END) AS parsed_date FROM persons WHERE birth_date_text IS NOT NULL
