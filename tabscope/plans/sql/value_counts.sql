SELECT column_name, value, count, rank FROM (
  SELECT 'last_name' AS column_name, last_name AS value, count(*)::BIGINT AS count,
         row_number() OVER (ORDER BY count(*) DESC, last_name ASC)::INTEGER AS rank
  FROM persons WHERE last_name IS NOT NULL GROUP BY last_name) WHERE rank <= 100
UNION ALL
SELECT column_name, value, count, rank FROM (
  SELECT 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS value, count(*)::BIGINT AS count,
         row_number() OVER (ORDER BY count(*) DESC, account_id ASC)::INTEGER AS rank
  FROM transfers WHERE account_id IS NOT NULL GROUP BY account_id) WHERE rank <= 100
