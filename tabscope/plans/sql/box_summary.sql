SELECT 'monthly_income' AS column_name, min(x) AS min_value, q1, med AS median, q3, max(x) AS max_value,
  min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS lower_whisker,
  max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS upper_whisker,
  count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count
FROM (SELECT monthly_income::DOUBLE AS x FROM persons WHERE monthly_income IS NOT NULL AND NOT isnan(monthly_income::DOUBLE)),
     (SELECT quantile_cont(monthly_income::DOUBLE, 0.25) AS q1, quantile_cont(monthly_income::DOUBLE, 0.5) AS med,
             quantile_cont(monthly_income::DOUBLE, 0.75) AS q3 FROM persons WHERE monthly_income IS NOT NULL AND NOT isnan(monthly_income::DOUBLE))
GROUP BY q1, med, q3
UNION ALL
SELECT 'balance' AS column_name, min(x) AS min_value, q1, med AS median, q3, max(x) AS max_value,
  min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS lower_whisker,
  max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS upper_whisker,
  count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count
FROM (SELECT balance::DOUBLE AS x FROM accounts WHERE balance IS NOT NULL AND NOT isnan(balance::DOUBLE)),
     (SELECT quantile_cont(balance::DOUBLE, 0.25) AS q1, quantile_cont(balance::DOUBLE, 0.5) AS med,
             quantile_cont(balance::DOUBLE, 0.75) AS q3 FROM accounts WHERE balance IS NOT NULL AND NOT isnan(balance::DOUBLE))
GROUP BY q1, med, q3
UNION ALL
SELECT 'amount' AS column_name, min(x) AS min_value, q1, med AS median, q3, max(x) AS max_value,
  min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS lower_whisker,
  max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS upper_whisker,
  count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count
FROM (SELECT amount::DOUBLE AS x FROM transfers WHERE amount IS NOT NULL AND NOT isnan(amount::DOUBLE)),
     (SELECT quantile_cont(amount::DOUBLE, 0.25) AS q1, quantile_cont(amount::DOUBLE, 0.5) AS med,
             quantile_cont(amount::DOUBLE, 0.75) AS q3 FROM transfers WHERE amount IS NOT NULL AND NOT isnan(amount::DOUBLE))
GROUP BY q1, med, q3
