-- Days on which a shop's redemptions depart from its usual level for that weekday.
WITH typed AS (
  SELECT merchant_id, coupon_id,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
), calendar AS (
  SELECT merchant_id, CAST(unnest(generate_series(min(used_on), max(used_on), INTERVAL 1 DAY)) AS DATE) AS used_on
  FROM typed
  GROUP BY merchant_id
), counts AS (
  SELECT c.merchant_id, c.used_on, count(t.coupon_id) AS redemptions
  FROM calendar c
  LEFT JOIN typed t ON t.merchant_id = c.merchant_id AND t.used_on = c.used_on
  GROUP BY ALL
), levels AS (
  SELECT *, median(redemptions) OVER (PARTITION BY merchant_id, dayofweek(used_on)) AS usual FROM counts
), spreads AS (
  SELECT *, greatest(1.0, CAST(1.4826 AS DOUBLE) * median(abs(redemptions - usual))
                          OVER (PARTITION BY merchant_id, dayofweek(used_on))) AS spread
  FROM levels
)
SELECT merchant_id, used_on, redemptions, usual, spread, (redemptions - usual) / spread AS deviation
FROM spreads
WHERE abs(redemptions - usual) > 3 * spread
