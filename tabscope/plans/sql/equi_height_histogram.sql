SELECT column_name, bucket, lower, upper, count, printf('%.2f - %.2f', round(lower, 2), round(upper, 2)) AS label FROM (
  WITH v AS (SELECT monthly_income::DOUBLE AS x FROM persons WHERE monthly_income IS NOT NULL AND NOT isnan(monthly_income::DOUBLE)),
  s AS (SELECT x, (row_number() OVER (ORDER BY x) - 1) AS r FROM v),
  n AS (SELECT count(*) AS n FROM v),
  pos AS (SELECT k, ((n.n - 1) * k) // 10 AS lo, ((n.n - 1) * k + 9) // 10 AS hi,
                 (((n.n - 1) * k) % 10)::DOUBLE / 10 AS frac FROM range(0, 11) t(k), n WHERE n.n > 0),
  e AS (SELECT pos.k, CASE WHEN frac = 0 OR a.x = b.x THEN a.x ELSE a.x + frac * (b.x - a.x) END AS edge
        FROM pos JOIN s a ON a.r = pos.lo JOIN s b ON b.r = pos.hi),
  d AS (SELECT DISTINCT edge FROM e),
  ed AS (SELECT edge, row_number() OVER (ORDER BY edge) AS i, count(*) OVER () AS m FROM d),
  b AS (SELECT CASE WHEN m = 1 THEN 1 ELSE i - 1 END AS bucket,
               CASE WHEN m = 1 THEN edge ELSE lag(edge) OVER (ORDER BY i) END AS lower, edge AS upper, m
        FROM ed)
  SELECT 'monthly_income' AS column_name, b.bucket::INTEGER AS bucket, b.lower, b.upper,
    (SELECT count(*) FROM v WHERE (b.bucket = 1 AND v.x <= b.upper) OR (v.x > b.lower AND v.x <= b.upper))::BIGINT AS count
  FROM b WHERE b.m = 1 OR b.bucket >= 1 AND b.lower IS NOT NULL)
UNION ALL
SELECT column_name, bucket, lower, upper, count, printf('%.2f - %.2f', round(lower, 2), round(upper, 2)) AS label FROM (
  WITH v AS (SELECT balance::DOUBLE AS x FROM accounts WHERE balance IS NOT NULL AND NOT isnan(balance::DOUBLE)),
  s AS (SELECT x, (row_number() OVER (ORDER BY x) - 1) AS r FROM v),
  n AS (SELECT count(*) AS n FROM v),
  pos AS (SELECT k, ((n.n - 1) * k) // 10 AS lo, ((n.n - 1) * k + 9) // 10 AS hi,
                 (((n.n - 1) * k) % 10)::DOUBLE / 10 AS frac FROM range(0, 11) t(k), n WHERE n.n > 0),
  e AS (SELECT pos.k, CASE WHEN frac = 0 OR a.x = b.x THEN a.x ELSE a.x + frac * (b.x - a.x) END AS edge
        FROM pos JOIN s a ON a.r = pos.lo JOIN s b ON b.r = pos.hi),
  d AS (SELECT DISTINCT edge FROM e),
  ed AS (SELECT edge, row_number() OVER (ORDER BY edge) AS i, count(*) OVER () AS m FROM d),
  b AS (SELECT CASE WHEN m = 1 THEN 1 ELSE i - 1 END AS bucket,
               CASE WHEN m = 1 THEN edge ELSE lag(edge) OVER (ORDER BY i) END AS lower, edge AS upper, m
        FROM ed)
  SELECT 'balance' AS column_name, b.bucket::INTEGER AS bucket, b.lower, b.upper,
    (SELECT count(*) FROM v WHERE (b.bucket = 1 AND v.x <= b.upper) OR (v.x > b.lower AND v.x <= b.upper))::BIGINT AS count
  FROM b WHERE b.m = 1 OR b.bucket >= 1 AND b.lower IS NOT NULL)
UNION ALL
SELECT column_name, bucket, lower, upper, count, printf('%.2f - %.2f', round(lower, 2), round(upper, 2)) AS label FROM (
  WITH v AS (SELECT amount::DOUBLE AS x FROM transfers WHERE amount IS NOT NULL AND NOT isnan(amount::DOUBLE)),
  s AS (SELECT x, (row_number() OVER (ORDER BY x) - 1) AS r FROM v),
  n AS (SELECT count(*) AS n FROM v),
  pos AS (SELECT k, ((n.n - 1) * k) // 10 AS lo, ((n.n - 1) * k + 9) // 10 AS hi,
                 (((n.n - 1) * k) % 10)::DOUBLE / 10 AS frac FROM range(0, 11) t(k), n WHERE n.n > 0),
  e AS (SELECT pos.k, CASE WHEN frac = 0 OR a.x = b.x THEN a.x ELSE a.x + frac * (b.x - a.x) END AS edge
        FROM pos JOIN s a ON a.r = pos.lo JOIN s b ON b.r = pos.hi),
  d AS (SELECT DISTINCT edge FROM e),
  ed AS (SELECT edge, row_number() OVER (ORDER BY edge) AS i, count(*) OVER () AS m FROM d),
  b AS (SELECT CASE WHEN m = 1 THEN 1 ELSE i - 1 END AS bucket,
               CASE WHEN m = 1 THEN edge ELSE lag(edge) OVER (ORDER BY i) END AS lower, edge AS upper, m
        FROM ed)
  SELECT 'amount' AS column_name, b.bucket::INTEGER AS bucket, b.lower, b.upper,
    (SELECT count(*) FROM v WHERE (b.bucket = 1 AND v.x <= b.upper) OR (v.x > b.lower AND v.x <= b.upper))::BIGINT AS count
  FROM b WHERE b.m = 1 OR b.bucket >= 1 AND b.lower IS NOT NULL)
