-- Weekday of receipt, Sunday 1 to Saturday 7, of each usable offline receipt.
WITH typed AS (
  SELECT user_id, coupon_id,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on
  FROM offline_log
  WHERE coupon_id IS NOT NULL
)
SELECT user_id, coupon_id, received_on, CAST(dayofweek(received_on) + 1 AS INTEGER) AS receive_weekday
FROM typed
WHERE received_on IS NOT NULL
