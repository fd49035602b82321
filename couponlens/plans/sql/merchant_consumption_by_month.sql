-- Class counts per merchant and month of the valid use date, else of the valid receipt date.
WITH flags AS (
  SELECT merchant_id,
         (coupon_id IS NOT NULL AND coupon_id <> 'null') AS has_coupon,
         (date IS NOT NULL AND date <> 'null') AS has_use,
         strftime(coalesce(
           CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END,
           CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END
         ), '%Y-%m') AS month
  FROM online_log
)
SELECT merchant_id, month,
       CAST(count_if(has_coupon AND NOT has_use) AS BIGINT) AS negative,
       CAST(count_if(has_use AND NOT has_coupon) AS BIGINT) AS normal,
       CAST(count_if(has_coupon AND has_use) AS BIGINT) AS positive
FROM flags
WHERE (has_coupon OR has_use) AND month IS NOT NULL
GROUP BY merchant_id, month
