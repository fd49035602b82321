-- Redemptions per merchant and valid use day, with the share of the standing 'fixed' coupon.
WITH used AS (
  SELECT merchant_id, coupon_id,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM online_log
  WHERE coupon_id IS NOT NULL AND coupon_id <> 'null'
)
SELECT merchant_id, used_on, CAST(count(*) AS BIGINT) AS redemptions,
       CAST(count_if(coupon_id = 'fixed') AS DOUBLE) / count(*) AS fixed_share
FROM used
WHERE used_on IS NOT NULL
GROUP BY merchant_id, used_on
