-- Receipts and redemptions per online discount text among rows with a coupon.
SELECT CASE WHEN discount_rate IS NOT NULL AND discount_rate <> 'null' THEN discount_rate END AS discount_rate,
       CAST(count(*) AS BIGINT) AS received,
       CAST(count_if(date IS NOT NULL AND date <> 'null') AS BIGINT) AS redeemed,
       CAST(count_if(date IS NOT NULL AND date <> 'null') AS DOUBLE) / count(*) AS rate
FROM online_log
WHERE coupon_id IS NOT NULL AND coupon_id <> 'null'
GROUP BY 1
