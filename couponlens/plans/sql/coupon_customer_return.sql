-- Per shop: customers whose first day there had a coupon purchase, the others, and how many of each came back.
WITH typed AS (
  SELECT merchant_id, user_id, coupon_id,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS day
  FROM offline_log
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY merchant_id, user_id ORDER BY day) AS visit
  FROM typed
  WHERE day IS NOT NULL
), customers AS (
  SELECT merchant_id, user_id,
         bool_or(visit = 1 AND coupon_id IS NOT NULL) AS won,
         max(visit) > 1 AS returned
  FROM ranked
  GROUP BY merchant_id, user_id
)
SELECT merchant_id,
       CAST(count_if(won) AS BIGINT) AS coupon_customers,
       CAST(count_if(won AND returned) AS BIGINT) AS coupon_returned,
       CAST(count_if(won AND returned) AS DOUBLE) / nullif(count_if(won), 0) AS coupon_return_rate,
       CAST(count_if(NOT won) AS BIGINT) AS plain_customers,
       CAST(count_if(NOT won AND returned) AS BIGINT) AS plain_returned,
       CAST(count_if(NOT won AND returned) AS DOUBLE) / nullif(count_if(NOT won), 0) AS plain_return_rate
FROM customers
GROUP BY merchant_id
