-- Product-limit estimate of the share of coupons still unused, per discount and day since receipt.
WITH typed AS (
  SELECT coupon_id, discount_rate AS discount_text,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
), parsed AS (
  SELECT *,
         TRY_CAST(regexp_extract(discount_text, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS dn,
         TRY_CAST(regexp_extract(split_part(discount_text, ':', 1), '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS da,
         TRY_CAST(regexp_extract(split_part(discount_text, ':', 2), '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS db,
         (SELECT greatest(max(received_on), max(used_on)) FROM typed) AS last_day
  FROM typed
  WHERE coupon_id IS NOT NULL AND received_on IS NOT NULL
), receipts AS (
  SELECT coalesce(CASE WHEN contains(discount_text, ':')
                       THEN CASE WHEN da <> 0 AND isfinite((da - db) / da) THEN (da - db) / da END
                       ELSE CASE WHEN isfinite(dn) THEN dn END END, 0.0) AS discount_rate,
         coalesce(used_on >= received_on, false) AS is_used,
         CAST(CASE WHEN used_on >= received_on THEN used_on ELSE last_day END - received_on AS INTEGER) AS day
  FROM parsed
), used_days AS (
  SELECT discount_rate, day, count(*) AS used FROM receipts WHERE is_used GROUP BY ALL
), risk AS (
  SELECT u.discount_rate, u.day, u.used,
         (SELECT count(*) FROM receipts r WHERE r.discount_rate = u.discount_rate AND r.day >= u.day) AS at_risk
  FROM used_days u
)
SELECT discount_rate, day, at_risk, used,
       product(1 - used / at_risk) OVER (PARTITION BY discount_rate ORDER BY day) AS unused_share
FROM risk
