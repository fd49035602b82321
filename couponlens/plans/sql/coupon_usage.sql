-- Redemptions per coupon: online rows whose coupon_id and date are both present
-- (missing is SQL NULL or the text 'null'), counted per exact coupon text.
SELECT coupon_id, CAST(count(*) AS BIGINT) AS uses
FROM online_log
WHERE coupon_id IS NOT NULL AND coupon_id <> 'null'
  AND date IS NOT NULL AND date <> 'null'
GROUP BY coupon_id
