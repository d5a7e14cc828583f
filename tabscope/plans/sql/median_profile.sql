SELECT 'persons' AS table_name, 'monthly_income' AS column_name, quantile_cont(monthly_income::DOUBLE, 0.5) AS median FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'risk_score' AS column_name, quantile_cont(risk_score::DOUBLE, 0.5) AS median FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'kyc_level' AS column_name, quantile_cont(kyc_level::DOUBLE, 0.5) AS median FROM persons
UNION ALL
SELECT 'accounts' AS table_name, 'balance' AS column_name, quantile_cont(balance::DOUBLE, 0.5) AS median FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'interest_rate' AS column_name, quantile_cont(interest_rate::DOUBLE, 0.5) AS median FROM accounts
