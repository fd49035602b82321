-- Offline rows with a coupon used on a valid date, however late.
WITH typed AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
)
SELECT user_id, merchant_id, coupon_id, discount_rate, date_received, used_on
FROM typed
WHERE coupon_id IS NOT NULL AND used_on IS NOT NULL
