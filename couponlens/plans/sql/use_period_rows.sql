-- Valid-date offline redemptions with the third of the month of use.
WITH typed AS (
  SELECT coupon_id, CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
  WHERE coupon_id IS NOT NULL
)
SELECT coupon_id, used_on,
       CASE WHEN day(used_on) <= 10 THEN 'early' WHEN day(used_on) <= 20 THEN 'mid' ELSE 'late' END AS period
FROM typed
WHERE used_on IS NOT NULL
