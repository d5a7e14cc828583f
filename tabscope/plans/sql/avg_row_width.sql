SELECT 'persons' AS table_name, avg((CASE WHEN "person_id" IS NULL THEN 0 ELSE 8 END + coalesce(strlen("national_id"), 0) + coalesce(strlen("first_name"), 0) + coalesce(strlen("last_name"), 0) + coalesce(strlen("email"), 0) + coalesce(strlen("gender"), 0) + coalesce(strlen("birth_date_text"), 0) + coalesce(strlen("city"), 0) + coalesce(strlen("status"), 0) + coalesce(strlen("segment"), 0) + CASE WHEN "monthly_income" IS NULL THEN 0 ELSE 8 END + coalesce(strlen("income_text"), 0) + CASE WHEN "risk_score" IS NULL THEN 0 ELSE 1 END + CASE WHEN "kyc_level" IS NULL THEN 0 ELSE 2 END + 0 + CASE WHEN "registered_on" IS NULL THEN 0 ELSE 3 END + CASE WHEN "created_at" IS NULL THEN 0 ELSE 8 END + CASE WHEN "updated_at" IS NULL THEN 0 ELSE 8 END + coalesce(strlen("notes"), 0))::DOUBLE) AS avg_row_width FROM persons
UNION ALL
SELECT 'accounts' AS table_name, avg((CASE WHEN "account_id" IS NULL THEN 0 ELSE 8 END + CASE WHEN "person_id" IS NULL THEN 0 ELSE 8 END + coalesce(strlen("iban"), 0) + coalesce(strlen("branch_code"), 0) + coalesce(strlen("product_code"), 0) + coalesce(strlen("currency"), 0) + CASE WHEN "balance" IS NULL THEN 0 ELSE 10 END + CASE WHEN "credit_limit" IS NULL THEN 0 ELSE 8 END + CASE WHEN "interest_rate" IS NULL THEN 0 ELSE 4 END + CASE WHEN "opened_on" IS NULL THEN 0 ELSE 3 END + CASE WHEN "closed_on" IS NULL THEN 0 ELSE 3 END + coalesce(strlen("opened_at_text"), 0) + 0 + coalesce(octet_length("signature"), 0) + CASE WHEN "updated_at" IS NULL THEN 0 ELSE 8 END)::DOUBLE) AS avg_row_width FROM accounts
UNION ALL
SELECT 'transfers' AS table_name, avg((CASE WHEN "transfer_id" IS NULL THEN 0 ELSE 8 END + CASE WHEN "account_id" IS NULL THEN 0 ELSE 8 END + coalesce(strlen("counterparty_iban"), 0) + coalesce(strlen("direction"), 0) + CASE WHEN "amount" IS NULL THEN 0 ELSE 10 END + coalesce(strlen("amount_text"), 0) + coalesce(strlen("currency"), 0) + CASE WHEN "fee" IS NULL THEN 0 ELSE 8 END + coalesce(strlen("channel"), 0) + coalesce(strlen("status"), 0) + CASE WHEN "value_date" IS NULL THEN 0 ELSE 3 END + coalesce(strlen("value_date_text"), 0) + CASE WHEN "booked_at" IS NULL THEN 0 ELSE 8 END + CASE WHEN "loaded_at" IS NULL THEN 0 ELSE 8 END + coalesce(strlen("description"), 0) + 0 + 0)::DOUBLE) AS avg_row_width FROM transfers
UNION ALL
SELECT 'branches' AS table_name, avg((coalesce(strlen("branch_code"), 0) + coalesce(strlen("branch_name"), 0) + coalesce(strlen("city"), 0) + coalesce(strlen("region_code"), 0) + CASE WHEN "opened_on" IS NULL THEN 0 ELSE 3 END + CASE WHEN "closed_on" IS NULL THEN 0 ELSE 3 END + CASE WHEN "staff_count" IS NULL THEN 0 ELSE 4 END + coalesce(strlen("contact_email"), 0))::DOUBLE) AS avg_row_width FROM branches
UNION ALL
SELECT 'declared_keys' AS table_name, avg((coalesce(strlen("table_name"), 0) + coalesce(strlen("column_name"), 0) + 0 + coalesce(strlen("ref_table"), 0) + coalesce(strlen("ref_column"), 0))::DOUBLE) AS avg_row_width FROM declared_keys
UNION ALL
SELECT 'check_rules' AS table_name, avg((CASE WHEN "rule_id" IS NULL THEN 0 ELSE 4 END + coalesce(strlen("table_name"), 0) + coalesce(strlen("column_name"), 0) + coalesce(strlen("check_name"), 0) + CASE WHEN "min_value" IS NULL THEN 0 ELSE 8 END + CASE WHEN "max_value" IS NULL THEN 0 ELSE 8 END + coalesce(strlen("allowed_values"), 0) + coalesce(strlen("pattern"), 0) + coalesce(strlen("case_mode"), 0) + 0 + CASE WHEN "start_date" IS NULL THEN 0 ELSE 3 END + CASE WHEN "end_date" IS NULL THEN 0 ELSE 3 END + CASE WHEN "as_of" IS NULL THEN 0 ELSE 3 END + coalesce(strlen("end_column"), 0) + coalesce(strlen("date_mask"), 0) + coalesce(strlen("ts_format"), 0) + 0)::DOUBLE) AS avg_row_width FROM check_rules
