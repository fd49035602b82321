-- Every scoring row with the receipt date parsed; a junk date becomes NULL and is flagged.
WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on
  FROM scoring_log
)
SELECT user_id, merchant_id, coupon_id, discount_rate, distance, received_on,
       (date_received IS NOT NULL AND received_on IS NULL) AS bad_received
FROM typed
