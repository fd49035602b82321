-- Every offline coupon receipt with the customer's latest purchase on an earlier day.
WITH receipts AS (
  SELECT row_number() OVER () AS n, user_id, merchant_id, coupon_id,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on
  FROM offline_log
  WHERE coupon_id IS NOT NULL
), purchases AS (
  SELECT 'shop' AS source, user_id, merchant_id, coupon_id,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
  UNION ALL
  SELECT 'online', user_id, merchant_id, nullif(coupon_id, 'null'),
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END
  FROM online_log
), ranked AS (
  SELECT r.n, r.user_id, r.merchant_id, r.coupon_id, r.received_on, p.source, p.used_on,
         p.merchant_id AS last_merchant_id, p.coupon_id AS last_coupon_id,
         row_number() OVER (PARTITION BY r.n ORDER BY p.used_on DESC NULLS LAST, p.source DESC, p.merchant_id,
                            p.coupon_id NULLS FIRST) AS place
  FROM receipts r
  LEFT JOIN purchases p ON p.user_id = r.user_id AND p.used_on < r.received_on
  WHERE r.received_on IS NOT NULL
)
SELECT user_id, merchant_id, coupon_id, received_on, source AS last_source, used_on AS last_on, last_merchant_id,
       last_coupon_id, CAST(received_on - used_on AS INTEGER) AS days_before
FROM ranked
WHERE place = 1
