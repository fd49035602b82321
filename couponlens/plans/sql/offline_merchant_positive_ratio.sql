-- Shop merchants with total and the positive share rounded half up to 3 decimals.
WITH counts AS (
  SELECT merchant_id,
         CAST(count_if(coupon_id IS NOT NULL AND date IS NULL) AS BIGINT) AS negative,
         CAST(count_if(coupon_id IS NULL AND date IS NOT NULL) AS BIGINT) AS normal,
         CAST(count_if(coupon_id IS NOT NULL AND date IS NOT NULL) AS BIGINT) AS positive
  FROM offline_log
  WHERE coupon_id IS NOT NULL OR date IS NOT NULL
  GROUP BY merchant_id
)
SELECT merchant_id, negative, normal, positive, negative + normal + positive AS total,
       CAST((2000 * positive + (negative + normal + positive)) // (2 * (negative + normal + positive)) AS DOUBLE) / 1000 AS positive_ratio
FROM counts
WHERE negative + normal + positive > 0
