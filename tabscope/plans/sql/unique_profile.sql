SELECT 'person_id' AS column_name, (SELECT count(*) FROM (SELECT "person_id" FROM persons GROUP BY "person_id" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'national_id' AS column_name, (SELECT count(*) FROM (SELECT "national_id" FROM persons GROUP BY "national_id" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'first_name' AS column_name, (SELECT count(*) FROM (SELECT "first_name" FROM persons GROUP BY "first_name" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'last_name' AS column_name, (SELECT count(*) FROM (SELECT "last_name" FROM persons GROUP BY "last_name" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'email' AS column_name, (SELECT count(*) FROM (SELECT "email" FROM persons GROUP BY "email" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'gender' AS column_name, (SELECT count(*) FROM (SELECT "gender" FROM persons GROUP BY "gender" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'birth_date_text' AS column_name, (SELECT count(*) FROM (SELECT "birth_date_text" FROM persons GROUP BY "birth_date_text" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'city' AS column_name, (SELECT count(*) FROM (SELECT "city" FROM persons GROUP BY "city" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'status' AS column_name, (SELECT count(*) FROM (SELECT "status" FROM persons GROUP BY "status" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'segment' AS column_name, (SELECT count(*) FROM (SELECT "segment" FROM persons GROUP BY "segment" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'monthly_income' AS column_name, (SELECT count(*) FROM (SELECT "monthly_income" FROM persons GROUP BY "monthly_income" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'income_text' AS column_name, (SELECT count(*) FROM (SELECT "income_text" FROM persons GROUP BY "income_text" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'risk_score' AS column_name, (SELECT count(*) FROM (SELECT "risk_score" FROM persons GROUP BY "risk_score" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'kyc_level' AS column_name, (SELECT count(*) FROM (SELECT "kyc_level" FROM persons GROUP BY "kyc_level" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'is_employee' AS column_name, (SELECT count(*) FROM (SELECT "is_employee" FROM persons GROUP BY "is_employee" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'registered_on' AS column_name, (SELECT count(*) FROM (SELECT "registered_on" FROM persons GROUP BY "registered_on" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'created_at' AS column_name, (SELECT count(*) FROM (SELECT "created_at" FROM persons GROUP BY "created_at" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'updated_at' AS column_name, (SELECT count(*) FROM (SELECT "updated_at" FROM persons GROUP BY "updated_at" HAVING count(*) = 1))::BIGINT AS unique_count
UNION ALL
SELECT 'notes' AS column_name, (SELECT count(*) FROM (SELECT "notes" FROM persons GROUP BY "notes" HAVING count(*) = 1))::BIGINT AS unique_count
