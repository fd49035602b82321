-- Negative, normal and positive offline rows per shop merchant (missing is SQL NULL).
SELECT merchant_id,
       CAST(count_if(coupon_id IS NOT NULL AND date IS NULL) AS BIGINT) AS negative,
       CAST(count_if(coupon_id IS NULL AND date IS NOT NULL) AS BIGINT) AS normal,
       CAST(count_if(coupon_id IS NOT NULL AND date IS NOT NULL) AS BIGINT) AS positive
FROM offline_log
WHERE coupon_id IS NOT NULL OR date IS NOT NULL
GROUP BY merchant_id
