-- Share of each coupon's valid-date redemptions per third of the month, each rounded half up.
WITH used AS (
  SELECT coupon_id,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
  WHERE coupon_id IS NOT NULL
), counts AS (
  SELECT coupon_id,
         count_if(day(used_on) <= 10) AS e, count_if(day(used_on) BETWEEN 11 AND 20) AS m,
         count_if(day(used_on) >= 21) AS l, count(*) AS t
  FROM used WHERE used_on IS NOT NULL GROUP BY coupon_id
)
SELECT coupon_id,
       CAST((2000 * e + t) // (2 * t) AS DOUBLE) / 1000 AS early_prob,
       CAST((2000 * m + t) // (2 * t) AS DOUBLE) / 1000 AS mid_prob,
       CAST((2000 * l + t) // (2 * t) AS DOUBLE) / 1000 AS late_prob
FROM counts
