-- Every offline row with both dates parsed; junk dates become NULL and are flagged.
WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
)
SELECT user_id, merchant_id, coupon_id, discount_rate, distance, received_on, used_on,
       (date_received IS NOT NULL AND received_on IS NULL) AS bad_received,
       (date IS NOT NULL AND used_on IS NULL) AS bad_used
FROM typed
