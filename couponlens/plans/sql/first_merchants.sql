-- The first ten merchant table rows by merchant id compared as text.
WITH flags AS (
  SELECT merchant_id,
         (coupon_id IS NOT NULL AND coupon_id <> 'null') AS has_coupon,
         (date IS NOT NULL AND date <> 'null') AS has_use
  FROM online_log
), counts AS (
  SELECT merchant_id,
         CAST(count_if(has_coupon AND NOT has_use) AS BIGINT) AS negative,
         CAST(count_if(has_use AND NOT has_coupon) AS BIGINT) AS normal,
         CAST(count_if(has_coupon AND has_use) AS BIGINT) AS positive
  FROM flags
  WHERE has_coupon OR has_use
  GROUP BY merchant_id
)
SELECT CAST(row_number() OVER (ORDER BY CAST(merchant_id AS VARCHAR)) AS INTEGER) AS rank,
       merchant_id, negative, normal, positive
FROM counts
ORDER BY CAST(merchant_id AS VARCHAR)
LIMIT 10
