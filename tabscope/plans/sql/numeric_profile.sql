SELECT 'persons' AS table_name, 'monthly_income' AS column_name, min(monthly_income::DOUBLE) AS min_value, max(monthly_income::DOUBLE) AS max_value, avg(monthly_income::DOUBLE) AS avg_value, stddev_samp(monthly_income::DOUBLE) AS std_dev, max(monthly_income::DOUBLE) - min(monthly_income::DOUBLE) AS value_range FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'risk_score' AS column_name, min(risk_score::DOUBLE) AS min_value, max(risk_score::DOUBLE) AS max_value, avg(risk_score::DOUBLE) AS avg_value, stddev_samp(risk_score::DOUBLE) AS std_dev, max(risk_score::DOUBLE) - min(risk_score::DOUBLE) AS value_range FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'kyc_level' AS column_name, min(kyc_level::DOUBLE) AS min_value, max(kyc_level::DOUBLE) AS max_value, avg(kyc_level::DOUBLE) AS avg_value, stddev_samp(kyc_level::DOUBLE) AS std_dev, max(kyc_level::DOUBLE) - min(kyc_level::DOUBLE) AS value_range FROM persons
UNION ALL
SELECT 'accounts' AS table_name, 'balance' AS column_name, min(balance::DOUBLE) AS min_value, max(balance::DOUBLE) AS max_value, avg(balance::DOUBLE) AS avg_value, stddev_samp(balance::DOUBLE) AS std_dev, max(balance::DOUBLE) - min(balance::DOUBLE) AS value_range FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'credit_limit' AS column_name, min(credit_limit::DOUBLE) AS min_value, max(credit_limit::DOUBLE) AS max_value, avg(credit_limit::DOUBLE) AS avg_value, stddev_samp(credit_limit::DOUBLE) AS std_dev, max(credit_limit::DOUBLE) - min(credit_limit::DOUBLE) AS value_range FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'interest_rate' AS column_name, min(interest_rate::DOUBLE) AS min_value, max(interest_rate::DOUBLE) AS max_value, avg(interest_rate::DOUBLE) AS avg_value, stddev_samp(interest_rate::DOUBLE) AS std_dev, max(interest_rate::DOUBLE) - min(interest_rate::DOUBLE) AS value_range FROM accounts
