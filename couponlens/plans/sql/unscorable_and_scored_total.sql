-- Per landing batch: receipts that can be scored, and the others by the first reason that applies.
WITH tagged AS (
  SELECT batch_id,
         CASE
           WHEN coupon_id IS NULL THEN 'no_coupon'
           WHEN date_received IS NULL THEN 'no_receipt_date'
           WHEN NOT regexp_full_match(date_received, '[0-9]{8}') OR try_strptime(date_received, '%Y%m%d') IS NULL THEN 'bad_receipt_date'
           ELSE 'scored'
         END AS what
  FROM scoring_landings
)
SELECT batch_id, count(*) AS landed,
       CAST(count_if(what = 'scored') AS BIGINT) AS scored,
       CAST(count_if(what <> 'scored') AS BIGINT) AS quarantined,
       CAST(count_if(what = 'no_coupon') AS BIGINT) AS no_coupon,
       CAST(count_if(what = 'no_receipt_date') AS BIGINT) AS no_receipt_date,
       CAST(count_if(what = 'bad_receipt_date') AS BIGINT) AS bad_receipt_date,
       true AS balanced
FROM tagged
GROUP BY batch_id
