-- Valid-date offline redemptions per coupon in days 1-10, 11-20 and 21-31 of the month.
WITH used AS (
  SELECT coupon_id,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
  WHERE coupon_id IS NOT NULL
)
SELECT coupon_id,
       CAST(count_if(day(used_on) <= 10) AS BIGINT) AS early,
       CAST(count_if(day(used_on) BETWEEN 11 AND 20) AS BIGINT) AS mid,
       CAST(count_if(day(used_on) >= 21) AS BIGINT) AS late,
       CAST(count(*) AS BIGINT) AS total
FROM used
WHERE used_on IS NOT NULL
GROUP BY coupon_id
