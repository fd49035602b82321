-- Long-form row counts per merchant and consumption class (class 'other' left out).
WITH classed AS (
  SELECT merchant_id,
         CASE
           WHEN (coupon_id IS NOT NULL AND coupon_id <> 'null') AND NOT (date IS NOT NULL AND date <> 'null') THEN 'negative'
           WHEN NOT (coupon_id IS NOT NULL AND coupon_id <> 'null') AND (date IS NOT NULL AND date <> 'null') THEN 'normal'
           WHEN (coupon_id IS NOT NULL AND coupon_id <> 'null') AND (date IS NOT NULL AND date <> 'null') THEN 'positive'
           ELSE 'other'
         END AS sample_type
  FROM online_log
)
SELECT merchant_id, sample_type, CAST(count(*) AS BIGINT) AS n
FROM classed
WHERE sample_type <> 'other'
GROUP BY merchant_id, sample_type
