SELECT 'account_id' AS column_name, 8.0::DOUBLE AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * 8.0::DOUBLE / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'person_id' AS column_name, 8.0::DOUBLE AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * 8.0::DOUBLE / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'iban' AS column_name, coalesce(avg(length("iban"))::DOUBLE, 0.0) AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("iban"))::DOUBLE, 0.0) / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'branch_code' AS column_name, coalesce(avg(length("branch_code"))::DOUBLE, 0.0) AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("branch_code"))::DOUBLE, 0.0) / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'product_code' AS column_name, coalesce(avg(length("product_code"))::DOUBLE, 0.0) AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("product_code"))::DOUBLE, 0.0) / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'currency' AS column_name, coalesce(avg(length("currency"))::DOUBLE, 0.0) AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("currency"))::DOUBLE, 0.0) / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'balance' AS column_name, 10.0::DOUBLE AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * 10.0::DOUBLE / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'credit_limit' AS column_name, 8.0::DOUBLE AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * 8.0::DOUBLE / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'interest_rate' AS column_name, 4.0::DOUBLE AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * 4.0::DOUBLE / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'opened_on' AS column_name, 3.0::DOUBLE AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * 3.0::DOUBLE / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'closed_on' AS column_name, 3.0::DOUBLE AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * 3.0::DOUBLE / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'opened_at_text' AS column_name, coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'is_active' AS column_name, 0.0::DOUBLE AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * 0.0::DOUBLE / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'signature' AS column_name, 0.0::DOUBLE AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * 0.0::DOUBLE / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
UNION ALL
SELECT 'updated_at' AS column_name, 8.0::DOUBLE AS avg_width, CASE WHEN (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) <> 0 THEN 100.0::DOUBLE * 8.0::DOUBLE / (8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("iban"))::DOUBLE, 0.0) + coalesce(avg(length("branch_code"))::DOUBLE, 0.0) + coalesce(avg(length("product_code"))::DOUBLE, 0.0) + coalesce(avg(length("currency"))::DOUBLE, 0.0) + 10.0::DOUBLE + 8.0::DOUBLE + 4.0::DOUBLE + 3.0::DOUBLE + 3.0::DOUBLE + coalesce(avg(length("opened_at_text"))::DOUBLE, 0.0) + 0.0::DOUBLE + 0.0::DOUBLE + 8.0::DOUBLE) END AS width_pct FROM accounts
