-- Scoring rows that cannot be scored, with the first reason that applies.
WITH reasons AS (
  SELECT user_id, merchant_id, coupon_id, date_received,
         CASE
           WHEN coupon_id IS NULL THEN 'no_coupon'
           WHEN date_received IS NULL THEN 'no_receipt_date'
           WHEN NOT regexp_full_match(date_received, '[0-9]{8}') OR try_strptime(date_received, '%Y%m%d') IS NULL THEN 'bad_receipt_date'
         END AS reason
  FROM scoring_log
)
SELECT * FROM reasons WHERE reason IS NOT NULL
