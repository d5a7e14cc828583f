SELECT 'persons' AS table_name, 'registered_on' AS column_name, strftime(min(registered_on::TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS min_date, strftime(max(registered_on::TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS max_date FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'created_at' AS column_name, strftime(min(created_at), '%Y-%m-%d %H:%M:%S') AS min_date, strftime(max(created_at), '%Y-%m-%d %H:%M:%S') AS max_date FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'updated_at' AS column_name, strftime(min(updated_at), '%Y-%m-%d %H:%M:%S') AS min_date, strftime(max(updated_at), '%Y-%m-%d %H:%M:%S') AS max_date FROM persons
UNION ALL
SELECT 'accounts' AS table_name, 'opened_on' AS column_name, strftime(min(opened_on::TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS min_date, strftime(max(opened_on::TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS max_date FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'closed_on' AS column_name, strftime(min(closed_on::TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS min_date, strftime(max(closed_on::TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS max_date FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'updated_at' AS column_name, strftime(min(timezone('UTC', updated_at)), '%Y-%m-%d %H:%M:%S') AS min_date, strftime(max(timezone('UTC', updated_at)), '%Y-%m-%d %H:%M:%S') AS max_date FROM accounts
UNION ALL
SELECT 'transfers' AS table_name, 'value_date' AS column_name, strftime(min(value_date::TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS min_date, strftime(max(value_date::TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS max_date FROM transfers
UNION ALL
SELECT 'transfers' AS table_name, 'booked_at' AS column_name, strftime(min(booked_at), '%Y-%m-%d %H:%M:%S') AS min_date, strftime(max(booked_at), '%Y-%m-%d %H:%M:%S') AS max_date FROM transfers
UNION ALL
SELECT 'transfers' AS table_name, 'loaded_at' AS column_name, strftime(min(loaded_at), '%Y-%m-%d %H:%M:%S') AS min_date, strftime(max(loaded_at), '%Y-%m-%d %H:%M:%S') AS max_date FROM transfers
