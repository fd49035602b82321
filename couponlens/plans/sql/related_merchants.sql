-- For each shop, the ten other shops with the largest share of common customers.
WITH customers AS (
  SELECT DISTINCT merchant_id, user_id
  FROM offline_log
  WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
), sizes AS (
  SELECT merchant_id, count(*) AS n FROM customers GROUP BY merchant_id
), shared AS (
  SELECT a.merchant_id, b.merchant_id AS related_merchant_id, count(*) AS shared_users
  FROM customers a JOIN customers b ON a.user_id = b.user_id AND a.merchant_id <> b.merchant_id
  GROUP BY ALL
), rated AS (
  SELECT s.*, CAST(shared_users AS DOUBLE) / (x.n + y.n - shared_users) AS similarity
  FROM shared s JOIN sizes x ON x.merchant_id = s.merchant_id JOIN sizes y ON y.merchant_id = s.related_merchant_id
)
SELECT merchant_id,
       CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY similarity DESC, related_merchant_id) AS INTEGER) AS rank,
       related_merchant_id, shared_users, similarity
FROM rated
QUALIFY rank <= 10
