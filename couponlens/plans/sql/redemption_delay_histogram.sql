-- Uses per whole-day delay from receipt to use, both dates valid.
WITH typed AS (
  SELECT CASE WHEN regexp_full_match(date_received, '[0-9]{8}') THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS received_on,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS used_on
  FROM offline_log
  WHERE coupon_id IS NOT NULL
)
SELECT CAST(used_on - received_on AS INTEGER) AS delay_days, CAST(count(*) AS BIGINT) AS uses,
       (used_on - received_on BETWEEN 0 AND 15) AS within_15d
FROM typed
WHERE received_on IS NOT NULL AND used_on IS NOT NULL
GROUP BY 1, 3
