-- Negative (coupon, no use), normal (use, no coupon) and positive (both) rows per merchant.
WITH flags AS (
  SELECT merchant_id,
         (coupon_id IS NOT NULL AND coupon_id <> 'null') AS has_coupon,
         (date IS NOT NULL AND date <> 'null') AS has_use
  FROM online_log
)
SELECT merchant_id,
       CAST(count_if(has_coupon AND NOT has_use) AS BIGINT) AS negative,
       CAST(count_if(has_use AND NOT has_coupon) AS BIGINT) AS normal,
       CAST(count_if(has_coupon AND has_use) AS BIGINT) AS positive
FROM flags
WHERE has_coupon OR has_use
GROUP BY merchant_id
