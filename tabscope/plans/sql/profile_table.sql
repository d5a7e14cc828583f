SELECT 1::INTEGER AS ordinal_position, 'person_id' AS column_name, 'bigint' AS data_type, 'numeric' AS category,
  count(*)::BIGINT AS row_count, count_if("person_id" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("person_id" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "person_id")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "person_id") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "person_id" FROM persons GROUP BY "person_id" HAVING count(*) = 1))::BIGINT AS unique_count,
  min("person_id"::DOUBLE) AS min_value, max("person_id"::DOUBLE) AS max_value,
  avg("person_id"::DOUBLE) AS avg_value, stddev_samp("person_id"::DOUBLE) AS std_dev,
  max("person_id"::DOUBLE) - min("person_id"::DOUBLE) AS value_range,
  quantile_cont("person_id"::DOUBLE, 0.5) AS median,
  NULL::INTEGER AS min_length,
  NULL::INTEGER AS max_length,
  NULL::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  8.0::DOUBLE AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * 8.0::DOUBLE / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 2::INTEGER AS ordinal_position, 'national_id' AS column_name, 'string' AS data_type, 'text' AS category,
  count(*)::BIGINT AS row_count, count_if("national_id" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("national_id" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "national_id")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "national_id") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "national_id" FROM persons GROUP BY "national_id" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  min(length("national_id"))::INTEGER AS min_length,
  max(length("national_id"))::INTEGER AS max_length,
  avg(length("national_id"))::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  coalesce(avg(length("national_id"))::DOUBLE, 0.0) AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("national_id"))::DOUBLE, 0.0) / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 3::INTEGER AS ordinal_position, 'first_name' AS column_name, 'string' AS data_type, 'text' AS category,
  count(*)::BIGINT AS row_count, count_if("first_name" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("first_name" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "first_name")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "first_name") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "first_name" FROM persons GROUP BY "first_name" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  min(length("first_name"))::INTEGER AS min_length,
  max(length("first_name"))::INTEGER AS max_length,
  avg(length("first_name"))::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  coalesce(avg(length("first_name"))::DOUBLE, 0.0) AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("first_name"))::DOUBLE, 0.0) / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 4::INTEGER AS ordinal_position, 'last_name' AS column_name, 'string' AS data_type, 'text' AS category,
  count(*)::BIGINT AS row_count, count_if("last_name" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("last_name" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "last_name")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "last_name") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "last_name" FROM persons GROUP BY "last_name" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  min(length("last_name"))::INTEGER AS min_length,
  max(length("last_name"))::INTEGER AS max_length,
  avg(length("last_name"))::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  coalesce(avg(length("last_name"))::DOUBLE, 0.0) AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("last_name"))::DOUBLE, 0.0) / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 5::INTEGER AS ordinal_position, 'email' AS column_name, 'string' AS data_type, 'text' AS category,
  count(*)::BIGINT AS row_count, count_if("email" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("email" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "email")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "email") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "email" FROM persons GROUP BY "email" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  min(length("email"))::INTEGER AS min_length,
  max(length("email"))::INTEGER AS max_length,
  avg(length("email"))::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  coalesce(avg(length("email"))::DOUBLE, 0.0) AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("email"))::DOUBLE, 0.0) / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 6::INTEGER AS ordinal_position, 'gender' AS column_name, 'string' AS data_type, 'text' AS category,
  count(*)::BIGINT AS row_count, count_if("gender" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("gender" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "gender")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "gender") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "gender" FROM persons GROUP BY "gender" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  min(length("gender"))::INTEGER AS min_length,
  max(length("gender"))::INTEGER AS max_length,
  avg(length("gender"))::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  coalesce(avg(length("gender"))::DOUBLE, 0.0) AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("gender"))::DOUBLE, 0.0) / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 7::INTEGER AS ordinal_position, 'birth_date_text' AS column_name, 'string' AS data_type, 'text' AS category,
  count(*)::BIGINT AS row_count, count_if("birth_date_text" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("birth_date_text" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "birth_date_text")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "birth_date_text") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "birth_date_text" FROM persons GROUP BY "birth_date_text" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  min(length("birth_date_text"))::INTEGER AS min_length,
  max(length("birth_date_text"))::INTEGER AS max_length,
  avg(length("birth_date_text"))::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 8::INTEGER AS ordinal_position, 'city' AS column_name, 'string' AS data_type, 'text' AS category,
  count(*)::BIGINT AS row_count, count_if("city" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("city" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "city")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "city") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "city" FROM persons GROUP BY "city" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  min(length("city"))::INTEGER AS min_length,
  max(length("city"))::INTEGER AS max_length,
  avg(length("city"))::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  coalesce(avg(length("city"))::DOUBLE, 0.0) AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("city"))::DOUBLE, 0.0) / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 9::INTEGER AS ordinal_position, 'status' AS column_name, 'string' AS data_type, 'text' AS category,
  count(*)::BIGINT AS row_count, count_if("status" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("status" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "status")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "status") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "status" FROM persons GROUP BY "status" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  min(length("status"))::INTEGER AS min_length,
  max(length("status"))::INTEGER AS max_length,
  avg(length("status"))::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  coalesce(avg(length("status"))::DOUBLE, 0.0) AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("status"))::DOUBLE, 0.0) / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 10::INTEGER AS ordinal_position, 'segment' AS column_name, 'string' AS data_type, 'text' AS category,
  count(*)::BIGINT AS row_count, count_if("segment" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("segment" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "segment")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "segment") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "segment" FROM persons GROUP BY "segment" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  min(length("segment"))::INTEGER AS min_length,
  max(length("segment"))::INTEGER AS max_length,
  avg(length("segment"))::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  coalesce(avg(length("segment"))::DOUBLE, 0.0) AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("segment"))::DOUBLE, 0.0) / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 11::INTEGER AS ordinal_position, 'monthly_income' AS column_name, 'decimal(14,2)' AS data_type, 'numeric' AS category,
  count(*)::BIGINT AS row_count, count_if("monthly_income" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("monthly_income" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "monthly_income")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "monthly_income") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "monthly_income" FROM persons GROUP BY "monthly_income" HAVING count(*) = 1))::BIGINT AS unique_count,
  min("monthly_income"::DOUBLE) AS min_value, max("monthly_income"::DOUBLE) AS max_value,
  avg("monthly_income"::DOUBLE) AS avg_value, stddev_samp("monthly_income"::DOUBLE) AS std_dev,
  max("monthly_income"::DOUBLE) - min("monthly_income"::DOUBLE) AS value_range,
  quantile_cont("monthly_income"::DOUBLE, 0.5) AS median,
  NULL::INTEGER AS min_length,
  NULL::INTEGER AS max_length,
  NULL::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  8.0::DOUBLE AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * 8.0::DOUBLE / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 12::INTEGER AS ordinal_position, 'income_text' AS column_name, 'string' AS data_type, 'text' AS category,
  count(*)::BIGINT AS row_count, count_if("income_text" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("income_text" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "income_text")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "income_text") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "income_text" FROM persons GROUP BY "income_text" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  min(length("income_text"))::INTEGER AS min_length,
  max(length("income_text"))::INTEGER AS max_length,
  avg(length("income_text"))::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  coalesce(avg(length("income_text"))::DOUBLE, 0.0) AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("income_text"))::DOUBLE, 0.0) / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 13::INTEGER AS ordinal_position, 'risk_score' AS column_name, 'tinyint' AS data_type, 'numeric' AS category,
  count(*)::BIGINT AS row_count, count_if("risk_score" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("risk_score" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "risk_score")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "risk_score") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "risk_score" FROM persons GROUP BY "risk_score" HAVING count(*) = 1))::BIGINT AS unique_count,
  min("risk_score"::DOUBLE) AS min_value, max("risk_score"::DOUBLE) AS max_value,
  avg("risk_score"::DOUBLE) AS avg_value, stddev_samp("risk_score"::DOUBLE) AS std_dev,
  max("risk_score"::DOUBLE) - min("risk_score"::DOUBLE) AS value_range,
  quantile_cont("risk_score"::DOUBLE, 0.5) AS median,
  NULL::INTEGER AS min_length,
  NULL::INTEGER AS max_length,
  NULL::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  1.0::DOUBLE AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * 1.0::DOUBLE / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 14::INTEGER AS ordinal_position, 'kyc_level' AS column_name, 'smallint' AS data_type, 'numeric' AS category,
  count(*)::BIGINT AS row_count, count_if("kyc_level" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("kyc_level" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "kyc_level")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "kyc_level") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "kyc_level" FROM persons GROUP BY "kyc_level" HAVING count(*) = 1))::BIGINT AS unique_count,
  min("kyc_level"::DOUBLE) AS min_value, max("kyc_level"::DOUBLE) AS max_value,
  avg("kyc_level"::DOUBLE) AS avg_value, stddev_samp("kyc_level"::DOUBLE) AS std_dev,
  max("kyc_level"::DOUBLE) - min("kyc_level"::DOUBLE) AS value_range,
  quantile_cont("kyc_level"::DOUBLE, 0.5) AS median,
  NULL::INTEGER AS min_length,
  NULL::INTEGER AS max_length,
  NULL::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  2.0::DOUBLE AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * 2.0::DOUBLE / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 15::INTEGER AS ordinal_position, 'is_employee' AS column_name, 'boolean' AS data_type, 'boolean' AS category,
  count(*)::BIGINT AS row_count, count_if("is_employee" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("is_employee" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "is_employee")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "is_employee") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "is_employee" FROM persons GROUP BY "is_employee" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  NULL::INTEGER AS min_length,
  NULL::INTEGER AS max_length,
  NULL::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  0.0::DOUBLE AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * 0.0::DOUBLE / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 16::INTEGER AS ordinal_position, 'registered_on' AS column_name, 'date' AS data_type, 'date' AS category,
  count(*)::BIGINT AS row_count, count_if("registered_on" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("registered_on" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "registered_on")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "registered_on") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "registered_on" FROM persons GROUP BY "registered_on" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  NULL::INTEGER AS min_length,
  NULL::INTEGER AS max_length,
  NULL::DOUBLE AS avg_length,
  strftime(min("registered_on"::TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS min_date,
  strftime(max("registered_on"::TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS max_date,
  3.0::DOUBLE AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * 3.0::DOUBLE / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 17::INTEGER AS ordinal_position, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, 'datetime' AS category,
  count(*)::BIGINT AS row_count, count_if("created_at" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("created_at" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "created_at")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "created_at") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "created_at" FROM persons GROUP BY "created_at" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  NULL::INTEGER AS min_length,
  NULL::INTEGER AS max_length,
  NULL::DOUBLE AS avg_length,
  strftime(min("created_at"), '%Y-%m-%d %H:%M:%S') AS min_date,
  strftime(max("created_at"), '%Y-%m-%d %H:%M:%S') AS max_date,
  8.0::DOUBLE AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * 8.0::DOUBLE / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 18::INTEGER AS ordinal_position, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, 'datetime' AS category,
  count(*)::BIGINT AS row_count, count_if("updated_at" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("updated_at" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "updated_at")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "updated_at") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "updated_at" FROM persons GROUP BY "updated_at" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  NULL::INTEGER AS min_length,
  NULL::INTEGER AS max_length,
  NULL::DOUBLE AS avg_length,
  strftime(min("updated_at"), '%Y-%m-%d %H:%M:%S') AS min_date,
  strftime(max("updated_at"), '%Y-%m-%d %H:%M:%S') AS max_date,
  8.0::DOUBLE AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * 8.0::DOUBLE / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
UNION ALL
SELECT 19::INTEGER AS ordinal_position, 'notes' AS column_name, 'string' AS data_type, 'text' AS category,
  count(*)::BIGINT AS row_count, count_if("notes" IS NULL)::BIGINT AS null_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if("notes" IS NULL) / count(*) END AS null_pct,
  count(DISTINCT "notes")::BIGINT AS distinct_count,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(DISTINCT "notes") / count(*) END AS distinct_pct,
  (SELECT count(*) FROM (SELECT "notes" FROM persons GROUP BY "notes" HAVING count(*) = 1))::BIGINT AS unique_count,
  NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
  NULL::DOUBLE AS avg_value, NULL::DOUBLE AS std_dev,
  NULL::DOUBLE AS value_range,
  NULL::DOUBLE AS median,
  min(length("notes"))::INTEGER AS min_length,
  max(length("notes"))::INTEGER AS max_length,
  avg(length("notes"))::DOUBLE AS avg_length,
  NULL::VARCHAR AS min_date,
  NULL::VARCHAR AS max_date,
  coalesce(avg(length("notes"))::DOUBLE, 0.0) AS avg_width,
  CASE WHEN (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) <> 0 THEN 100.0::DOUBLE * coalesce(avg(length("notes"))::DOUBLE, 0.0) / (8.0::DOUBLE + coalesce(avg(length("national_id"))::DOUBLE, 0.0) + coalesce(avg(length("first_name"))::DOUBLE, 0.0) + coalesce(avg(length("last_name"))::DOUBLE, 0.0) + coalesce(avg(length("email"))::DOUBLE, 0.0) + coalesce(avg(length("gender"))::DOUBLE, 0.0) + coalesce(avg(length("birth_date_text"))::DOUBLE, 0.0) + coalesce(avg(length("city"))::DOUBLE, 0.0) + coalesce(avg(length("status"))::DOUBLE, 0.0) + coalesce(avg(length("segment"))::DOUBLE, 0.0) + 8.0::DOUBLE + coalesce(avg(length("income_text"))::DOUBLE, 0.0) + 1.0::DOUBLE + 2.0::DOUBLE + 0.0::DOUBLE + 3.0::DOUBLE + 8.0::DOUBLE + 8.0::DOUBLE + coalesce(avg(length("notes"))::DOUBLE, 0.0)) END AS width_pct
FROM persons
