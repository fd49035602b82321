-- Share of rows per value of each model feature in labelled history and in the July receipts.
WITH hist_typed AS (
  SELECT discount_rate AS discount_text, distance AS distance_text,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on
  FROM offline_log WHERE coupon_id IS NOT NULL
), july_typed AS (
  SELECT discount_rate AS discount_text, distance AS distance_text,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on
  FROM scoring_log WHERE coupon_id IS NOT NULL
), both_sides AS (
  SELECT 'history' AS side, * FROM hist_typed WHERE received_on IS NOT NULL
  UNION ALL
  SELECT 'scoring' AS side, * FROM july_typed WHERE received_on IS NOT NULL
), parsed AS (
  SELECT side, received_on, discount_text,
         TRY_CAST(regexp_extract(discount_text, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS dn,
         TRY_CAST(regexp_extract(split_part(discount_text, ':', 1), '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS da,
         TRY_CAST(regexp_extract(split_part(discount_text, ':', 2), '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS db,
         TRY_CAST(regexp_extract(distance_text, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS dist
  FROM both_sides
), features AS (
  SELECT side,
         coalesce(CASE WHEN contains(discount_text, ':')
                       THEN CASE WHEN da <> 0 AND isfinite((da - db) / da) THEN (da - db) / da END
                       ELSE CASE WHEN isfinite(dn) THEN dn END END, 0.0) AS discount_rate,
         coalesce(CASE WHEN isfinite(dist) THEN dist END, -1.0) AS distance,
         CAST(dayofweek(received_on) + 1 AS DOUBLE) AS receive_weekday
  FROM parsed
), long AS (
  SELECT side, 'discount_rate' AS feature, discount_rate AS value FROM features
  UNION ALL SELECT side, 'distance', distance FROM features
  UNION ALL SELECT side, 'receive_weekday', receive_weekday FROM features
), shares AS (
  SELECT side, feature, value,
         CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY side, feature) AS share
  FROM long GROUP BY side, feature, value
)
SELECT feature, value,
       coalesce(max(share) FILTER (WHERE side = 'history'), 0.0) AS history_share,
       coalesce(max(share) FILTER (WHERE side = 'scoring'), 0.0) AS scoring_share
FROM shares
GROUP BY feature, value
