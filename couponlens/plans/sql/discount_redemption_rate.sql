-- 15-day redemption rate per discount rate feature value.
WITH typed AS (
  SELECT user_id, merchant_id, coupon_id, discount_rate AS discount_text, distance AS distance_text,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
  WHERE coupon_id IS NOT NULL
), parsed AS (
  SELECT *,
         TRY_CAST(regexp_extract(discount_text, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS dn,
         TRY_CAST(regexp_extract(split_part(discount_text, ':', 1), '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS da,
         TRY_CAST(regexp_extract(split_part(discount_text, ':', 2), '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS db,
         TRY_CAST(regexp_extract(distance_text, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS dist
  FROM typed
  WHERE received_on IS NOT NULL
), features AS (
SELECT user_id, merchant_id, coupon_id, received_on,
       CAST(coalesce(used_on - received_on BETWEEN 0 AND 15, false) AS INTEGER) AS label,
       coalesce(CASE WHEN contains(discount_text, ':')
                     THEN CASE WHEN da <> 0 AND isfinite((da - db) / da) THEN (da - db) / da END
                     ELSE CASE WHEN isfinite(dn) THEN dn END END, 0.0) AS discount_rate,
       coalesce(CASE WHEN isfinite(dist) THEN dist END, -1.0) AS distance,
       CAST(dayofweek(received_on) + 1 AS INTEGER) AS receive_weekday
FROM parsed
)
SELECT discount_rate, CAST(count(*) AS BIGINT) AS receipts,
       CAST(count_if(label = 1) AS BIGINT) AS redeemed_15d,
       CAST(count_if(label = 1) AS DOUBLE) / count(*) AS rate
FROM features
GROUP BY discount_rate
