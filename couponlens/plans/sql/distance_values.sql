-- Numeric distance for every distinct distance text (NULL included) of both logs.
WITH texts AS (
  SELECT distance FROM offline_log
  UNION
  SELECT distance FROM scoring_log
), parsed AS (
  SELECT distance AS distance_text,
         TRY_CAST(regexp_extract(distance, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS d
  FROM texts
)
SELECT distance_text, coalesce(CASE WHEN isfinite(d) THEN d END, -1.0) AS distance
FROM parsed
