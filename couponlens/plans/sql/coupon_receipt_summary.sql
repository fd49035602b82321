-- Per coupon: receipts, receiving users, merchants, receipt date range and discount texts.
WITH typed AS (
  SELECT user_id, merchant_id, coupon_id, discount_rate,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on
  FROM offline_log
  WHERE coupon_id IS NOT NULL
)
SELECT coupon_id, CAST(count(*) AS BIGINT) AS receipts,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT merchant_id) AS BIGINT) AS merchants,
       min(received_on) AS first_received, max(received_on) AS last_received,
       CAST(count(DISTINCT discount_rate) AS BIGINT) AS discount_texts
FROM typed
WHERE received_on IS NOT NULL
GROUP BY coupon_id
