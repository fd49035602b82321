-- Receipts, 15-day redemptions and their rate per offline coupon.
WITH typed AS (
  SELECT coupon_id,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
  WHERE coupon_id IS NOT NULL
)
SELECT coupon_id, CAST(count(*) AS BIGINT) AS receipts,
       CAST(count_if(coalesce(used_on - received_on BETWEEN 0 AND 15, false)) AS BIGINT) AS redeemed_15d,
       CAST(count_if(coalesce(used_on - received_on BETWEEN 0 AND 15, false)) AS DOUBLE) / count(*) AS rate
FROM typed
WHERE received_on IS NOT NULL
GROUP BY coupon_id
