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
  WHEN spark_type = 'binary' THEN 'binary' ELSE 'other' END AS category FROM c)
SELECT cat.table_name, cat.column_name,
  coalesce(bool_or(k.is_primary_key), false) AS is_primary_key,
  coalesce(bool_or(NOT k.is_primary_key), false) AS is_foreign_key,
  max(CASE WHEN NOT k.is_primary_key THEN k.ref_table END) AS ref_table,
  max(CASE WHEN NOT k.is_primary_key THEN k.ref_column END) AS ref_column
FROM cat LEFT JOIN declared_keys k ON k.table_name = cat.table_name AND k.column_name = cat.column_name
GROUP BY cat.table_name, cat.column_name
