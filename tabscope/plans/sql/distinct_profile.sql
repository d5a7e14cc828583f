SELECT 'person_id' AS column_name, count(DISTINCT "person_id")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "person_id") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'national_id' AS column_name, count(DISTINCT "national_id")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "national_id") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'first_name' AS column_name, count(DISTINCT "first_name")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "first_name") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'last_name' AS column_name, count(DISTINCT "last_name")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "last_name") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'email' AS column_name, count(DISTINCT "email")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "email") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'gender' AS column_name, count(DISTINCT "gender")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "gender") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'birth_date_text' AS column_name, count(DISTINCT "birth_date_text")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "birth_date_text") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'city' AS column_name, count(DISTINCT "city")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "city") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'status' AS column_name, count(DISTINCT "status")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "status") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'segment' AS column_name, count(DISTINCT "segment")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "segment") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'monthly_income' AS column_name, count(DISTINCT "monthly_income")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "monthly_income") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'income_text' AS column_name, count(DISTINCT "income_text")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "income_text") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'risk_score' AS column_name, count(DISTINCT "risk_score")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "risk_score") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'kyc_level' AS column_name, count(DISTINCT "kyc_level")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "kyc_level") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'is_employee' AS column_name, count(DISTINCT "is_employee")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "is_employee") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'registered_on' AS column_name, count(DISTINCT "registered_on")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "registered_on") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'created_at' AS column_name, count(DISTINCT "created_at")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "created_at") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'updated_at' AS column_name, count(DISTINCT "updated_at")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "updated_at") / count(*) END AS distinct_pct FROM persons
UNION ALL
SELECT 'notes' AS column_name, count(DISTINCT "notes")::BIGINT AS distinct_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "notes") / count(*) END AS distinct_pct FROM persons
