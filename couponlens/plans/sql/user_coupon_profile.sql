-- Per offline user: receipts, 15-day redemptions, purchases without coupon, shops and rate.
WITH typed AS (
  SELECT user_id, merchant_id, coupon_id, date,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
)
SELECT user_id,
       CAST(count_if(coupon_id IS NOT NULL AND received_on IS NOT NULL) AS BIGINT) AS receipts,
       CAST(count_if(coalesce(coupon_id IS NOT NULL AND used_on - received_on BETWEEN 0 AND 15, false)) AS BIGINT) AS redeemed_15d,
       CAST(count_if(coupon_id IS NULL AND date IS NOT NULL) AS BIGINT) AS plain_purchases,
       CAST(count(DISTINCT merchant_id) AS BIGINT) AS merchants,
       CAST(count_if(coalesce(coupon_id IS NOT NULL AND used_on - received_on BETWEEN 0 AND 15, false)) AS DOUBLE)
         / nullif(count_if(coupon_id IS NOT NULL AND received_on IS NOT NULL), 0) AS rate
FROM typed
GROUP BY user_id
