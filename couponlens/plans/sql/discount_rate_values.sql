-- Paid fraction for every distinct discount text of the offline and scoring logs.
WITH texts AS (
  SELECT discount_rate FROM offline_log WHERE discount_rate IS NOT NULL
  UNION
  SELECT discount_rate FROM scoring_log WHERE discount_rate IS NOT NULL
), parsed AS (
  SELECT discount_rate,
         TRY_CAST(regexp_extract(discount_rate, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS dn,
         TRY_CAST(regexp_extract(split_part(discount_rate, ':', 1), '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS da,
         TRY_CAST(regexp_extract(split_part(discount_rate, ':', 2), '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS db
  FROM texts
)
SELECT discount_rate,
       coalesce(CASE WHEN contains(discount_rate, ':')
                     THEN CASE WHEN da <> 0 AND isfinite((da - db) / da) THEN (da - db) / da END
                     ELSE CASE WHEN isfinite(dn) THEN dn END END, 0.0) AS rate
FROM parsed
