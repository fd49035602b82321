-- Class counts per user with the distinct merchants among the counted rows.
WITH flags AS (
  SELECT user_id, merchant_id,
         (coupon_id IS NOT NULL AND coupon_id <> 'null') AS has_coupon,
         (date IS NOT NULL AND date <> 'null') AS has_use
  FROM online_log
)
SELECT user_id,
       CAST(count_if(has_coupon AND NOT has_use) AS BIGINT) AS negative,
       CAST(count_if(has_use AND NOT has_coupon) AS BIGINT) AS normal,
       CAST(count_if(has_coupon AND has_use) AS BIGINT) AS positive,
       CAST(count(DISTINCT merchant_id) AS BIGINT) AS merchants
FROM flags
WHERE has_coupon OR has_use
GROUP BY user_id
