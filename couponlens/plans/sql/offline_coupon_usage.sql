-- Offline redemptions per coupon: coupon and use date both not NULL.
SELECT coupon_id, CAST(count(*) AS BIGINT) AS uses
FROM offline_log
WHERE coupon_id IS NOT NULL AND date IS NOT NULL
GROUP BY coupon_id
