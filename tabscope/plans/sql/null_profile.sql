SELECT 'person_id' AS column_name, count_if("person_id" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("person_id" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'national_id' AS column_name, count_if("national_id" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("national_id" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'first_name' AS column_name, count_if("first_name" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("first_name" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'last_name' AS column_name, count_if("last_name" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("last_name" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'email' AS column_name, count_if("email" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("email" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'gender' AS column_name, count_if("gender" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("gender" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'birth_date_text' AS column_name, count_if("birth_date_text" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("birth_date_text" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'city' AS column_name, count_if("city" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("city" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'status' AS column_name, count_if("status" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("status" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'segment' AS column_name, count_if("segment" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("segment" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'monthly_income' AS column_name, count_if("monthly_income" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("monthly_income" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'income_text' AS column_name, count_if("income_text" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("income_text" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'risk_score' AS column_name, count_if("risk_score" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("risk_score" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'kyc_level' AS column_name, count_if("kyc_level" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("kyc_level" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'is_employee' AS column_name, count_if("is_employee" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("is_employee" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'registered_on' AS column_name, count_if("registered_on" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("registered_on" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'created_at' AS column_name, count_if("created_at" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("created_at" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'updated_at' AS column_name, count_if("updated_at" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("updated_at" IS NULL) / count(*) END AS null_pct FROM persons
UNION ALL
SELECT 'notes' AS column_name, count_if("notes" IS NULL)::BIGINT AS null_count, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("notes" IS NULL) / count(*) END AS null_pct FROM persons
