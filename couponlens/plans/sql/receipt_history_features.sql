-- Labelled and July receipts with the earlier receipts, redemptions and purchases of their ids.
WITH offline_typed AS (
  SELECT user_id, merchant_id, coupon_id, discount_rate AS discount_text, distance AS distance_text,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
  WHERE coupon_id IS NOT NULL
), online_days AS (
  SELECT user_id, CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM online_log
), receipts AS (
  SELECT 'history' AS source, user_id, merchant_id, coupon_id, discount_text, distance_text, received_on,
         CAST(coalesce(used_on - received_on BETWEEN 0 AND 15, false) AS INTEGER) AS label
  FROM offline_typed
  WHERE received_on IS NOT NULL
  UNION ALL
  SELECT 'scoring', user_id, merchant_id, coupon_id, discount_rate, distance,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS day, NULL
  FROM scoring_log
  WHERE coupon_id IS NOT NULL AND day IS NOT NULL
), parsed AS (
  SELECT *,
         TRY_CAST(regexp_extract(discount_text, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS dn,
         TRY_CAST(regexp_extract(split_part(discount_text, ':', 1), '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS da,
         TRY_CAST(regexp_extract(split_part(discount_text, ':', 2), '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS db,
         TRY_CAST(regexp_extract(distance_text, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS dist
  FROM receipts
)
SELECT source, user_id, merchant_id, coupon_id, received_on, label,
       coalesce(CASE WHEN contains(discount_text, ':')
                     THEN CASE WHEN da <> 0 AND isfinite((da - db) / da) THEN (da - db) / da END
                     ELSE CASE WHEN isfinite(dn) THEN dn END END, 0.0) AS discount_rate,
       coalesce(CASE WHEN isfinite(dist) THEN dist END, -1.0) AS distance,
       CAST(dayofweek(received_on) + 1 AS INTEGER) AS receive_weekday,
       (SELECT count(*) FROM offline_typed o WHERE o.user_id = p.user_id AND o.received_on < p.received_on) AS user_receipts,
       (SELECT count(*) FROM offline_typed o WHERE o.merchant_id = p.merchant_id AND o.received_on < p.received_on) AS merchant_receipts,
       (SELECT count(*) FROM offline_typed o WHERE o.coupon_id = p.coupon_id AND o.received_on < p.received_on) AS coupon_receipts,
       (SELECT count(*) FROM offline_typed o WHERE o.user_id = p.user_id AND o.used_on < p.received_on) AS user_redeemed,
       (SELECT count(*) FROM offline_typed o WHERE o.merchant_id = p.merchant_id AND o.used_on < p.received_on) AS merchant_redeemed,
       (SELECT count(*) FROM offline_typed o WHERE o.coupon_id = p.coupon_id AND o.used_on < p.received_on) AS coupon_redeemed,
       CAST(received_on - (SELECT max(o.received_on) FROM offline_typed o
                           WHERE o.user_id = p.user_id AND o.received_on < p.received_on) AS INTEGER) AS days_since_receipt,
       (SELECT count(*) FROM online_days o WHERE o.user_id = p.user_id AND o.used_on < p.received_on) AS online_purchases
FROM parsed p
