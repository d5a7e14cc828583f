WITH c AS (
  SELECT table_name, column_name, ordinal_position::INTEGER AS ordinal_position, CASE
  WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BIGINT' THEN 'bigint'
  WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'SMALLINT' THEN 'smallint'
  WHEN data_type = 'TINYINT' THEN 'tinyint' WHEN data_type = 'DOUBLE' THEN 'double'
  WHEN data_type = 'FLOAT' THEN 'float' WHEN data_type = 'DATE' THEN 'date'
  WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz' WHEN data_type = 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
  WHEN data_type = 'BOOLEAN' THEN 'boolean' WHEN data_type = 'BLOB' THEN 'binary'
  WHEN data_type = 'VARCHAR[]' THEN 'array<string>'
  WHEN data_type LIKE 'DECIMAL%' THEN lower(data_type)
  WHEN data_type LIKE 'STRUCT%' THEN replace(replace(replace(replace(lower(data_type), ' varchar', ':string'), 'struct(', 'struct<'), ')', '>'), ', ', ',')
  ELSE lower(data_type) END AS spark_type
  FROM information_schema.columns WHERE table_name IN ('persons', 'accounts', 'transfers', 'branches', 'declared_keys', 'check_rules')),
cat AS (SELECT table_name, column_name, ordinal_position, spark_type AS data_type, CASE
  WHEN spark_type IN ('tinyint','smallint','int','bigint','float','double') OR spark_type LIKE 'decimal%' THEN 'numeric'
  WHEN spark_type = 'string' THEN 'text' WHEN spark_type = 'date' THEN 'date'
  WHEN spark_type IN ('timestamp','timestamp_ntz') THEN 'datetime' WHEN spark_type = 'boolean' THEN 'boolean'
  WHEN spark_type = 'binary' THEN 'binary' ELSE 'other' END AS category FROM c),
applies(category, check_name) AS (VALUES ('numeric', 'null_check'), ('numeric', 'distinct_check'), ('numeric', 'letter_check'), ('numeric', 'number_check'), ('numeric', 'range_check'), ('numeric', 'allowed_values'), ('numeric', 'eng_numeric_format'), ('numeric', 'tr_numeric_format'), ('numeric', 'positive_value'), ('text', 'null_check'), ('text', 'distinct_check'), ('text', 'letter_check'), ('text', 'number_check'), ('text', 'length_check'), ('text', 'allowed_values'), ('text', 'eng_numeric_format'), ('text', 'tr_numeric_format'), ('text', 'case_consistency'), ('text', 'no_special_chars'), ('text', 'email_format'), ('text', 'regex_pattern'), ('text', 'tckn_check'), ('text', 'date_check'), ('text', 'date_format_check'), ('text', 'datetime_check'), ('date', 'null_check'), ('date', 'distinct_check'), ('date', 'letter_check'), ('date', 'number_check'), ('date', 'future_date'), ('date', 'date_range'), ('date', 'date_logic_check'), ('datetime', 'null_check'), ('datetime', 'distinct_check'), ('datetime', 'letter_check'), ('datetime', 'number_check'), ('datetime', 'future_date'), ('datetime', 'date_range'), ('datetime', 'date_logic_check'), ('boolean', 'null_check'), ('boolean', 'distinct_check'), ('boolean', 'letter_check'), ('boolean', 'number_check'), ('boolean', 'allowed_values'), ('binary', 'null_check'), ('binary', 'distinct_check'), ('binary', 'letter_check'), ('binary', 'number_check'), ('other', 'null_check'), ('other', 'distinct_check'), ('other', 'letter_check'), ('other', 'number_check'))
SELECT cat.table_name, cat.column_name, cat.category, applies.check_name FROM cat JOIN applies USING (category)
