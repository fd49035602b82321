-- Export lines the reader drops, with the reason.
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
)
SELECT file_name, line_no, reason, line FROM reasoned WHERE reason IS NOT NULL
