-- Redemptions per coupon computed from the parsed export lines.
WITH cleaned AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM online_lines
), reasoned AS (
  SELECT *,
         CASE
           WHEN line = 'User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date' THEN 'header'
           WHEN regexp_full_match(line, '\s*') THEN 'blank'
           WHEN len(string_split(regexp_replace(line, ',+$', ''), ',')) < 7 THEN 'short'
         END AS reason
  FROM cleaned
), parsed AS (
  SELECT file_name, line_no,
       nullif(string_split(line, ',')[1], 'null') AS user_id,
       nullif(string_split(line, ',')[2], 'null') AS merchant_id,
       nullif(string_split(line, ',')[3], 'null') AS action,
       nullif(string_split(line, ',')[4], 'null') AS coupon_id,
       nullif(string_split(line, ',')[5], 'null') AS discount_rate,
       nullif(string_split(line, ',')[6], 'null') AS date_received,
       nullif(string_split(line, ',')[7], 'null') AS date
  FROM reasoned WHERE reason IS NULL
)
SELECT coupon_id, CAST(count(*) AS BIGINT) AS uses
FROM parsed
WHERE coupon_id IS NOT NULL AND date IS NOT NULL
GROUP BY coupon_id
