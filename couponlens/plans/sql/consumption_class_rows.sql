-- Every online row with its consumption class.
SELECT user_id, merchant_id, coupon_id, date,
       CASE
         WHEN (coupon_id IS NOT NULL AND coupon_id <> 'null') AND NOT (date IS NOT NULL AND date <> 'null') THEN 'negative'
         WHEN NOT (coupon_id IS NOT NULL AND coupon_id <> 'null') AND (date IS NOT NULL AND date <> 'null') THEN 'normal'
         WHEN (coupon_id IS NOT NULL AND coupon_id <> 'null') AND (date IS NOT NULL AND date <> 'null') THEN 'positive'
         ELSE 'other'
       END AS sample_type
FROM online_log
