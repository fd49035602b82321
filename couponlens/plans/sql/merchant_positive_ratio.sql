-- Merchant table with its total and the positive share rounded half up to 3 decimals,
-- computed on integers so that ties such as 1/16 always round up.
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
SELECT merchant_id, negative, normal, positive,
       negative + normal + positive AS total,
       CAST((2000 * positive + (negative + normal + positive)) // (2 * (negative + normal + positive)) AS DOUBLE) / 1000 AS positive_ratio
FROM counts
WHERE negative + normal + positive > 0
