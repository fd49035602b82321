-- Offline coupon receipts with the delay to use and the 15-day label.
WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
)
SELECT user_id, merchant_id, coupon_id, received_on, used_on,
       CAST(used_on - received_on AS INTEGER) AS days_to_use,
       CAST(coalesce(used_on - received_on BETWEEN 0 AND 15, false) AS INTEGER) AS label
FROM typed
WHERE coupon_id IS NOT NULL AND received_on IS NOT NULL
