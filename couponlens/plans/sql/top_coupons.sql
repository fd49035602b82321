-- The ten most redeemed online coupons, ties by coupon id.
WITH usage AS (
  SELECT coupon_id, CAST(count(*) AS BIGINT) AS uses
  FROM online_log
  WHERE coupon_id IS NOT NULL AND coupon_id <> 'null'
    AND date IS NOT NULL AND date <> 'null'
  GROUP BY coupon_id
)
SELECT CAST(row_number() OVER (ORDER BY uses DESC, coupon_id) AS INTEGER) AS rank, coupon_id, uses
FROM usage
ORDER BY uses DESC, coupon_id
LIMIT 10
