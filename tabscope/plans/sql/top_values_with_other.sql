SELECT column_name, rank, value, count, is_other FROM (
  SELECT 'city' AS column_name, row_number() OVER (ORDER BY count(*) DESC, city ASC)::INTEGER AS rank,
         city AS value, count(*)::BIGINT AS count, false AS is_other
  FROM persons WHERE city IS NOT NULL GROUP BY city) WHERE rank <= 9
UNION ALL
SELECT 'city', 10, NULL, rest, true FROM (
  SELECT (SELECT count(*) FROM persons WHERE city IS NOT NULL) - coalesce((SELECT sum(n) FROM (
      SELECT count(*) AS n FROM persons WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city ASC LIMIT 9)), 0) AS rest)
  WHERE rest > 0
UNION ALL
SELECT column_name, rank, value, count, is_other FROM (
  SELECT 'channel' AS column_name, row_number() OVER (ORDER BY count(*) DESC, channel ASC)::INTEGER AS rank,
         channel AS value, count(*)::BIGINT AS count, false AS is_other
  FROM transfers WHERE channel IS NOT NULL GROUP BY channel) WHERE rank <= 9
UNION ALL
SELECT 'channel', 10, NULL, rest, true FROM (
  SELECT (SELECT count(*) FROM transfers WHERE channel IS NOT NULL) - coalesce((SELECT sum(n) FROM (
      SELECT count(*) AS n FROM transfers WHERE channel IS NOT NULL GROUP BY channel ORDER BY count(*) DESC, channel ASC LIMIT 9)), 0) AS rest)
  WHERE rest > 0
