-- Missing, rule-breaking and repeated values per column of the three coupon logs.
SELECT 'online_log' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(user_id IS NULL) AS BIGINT) AS missing,
       CAST(0 AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM online_log)) AS BIGINT) AS repeated_rows
FROM online_log
UNION ALL
SELECT 'online_log' AS table_name, 'merchant_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(merchant_id IS NULL) AS BIGINT) AS missing,
       CAST(0 AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM online_log)) AS BIGINT) AS repeated_rows
FROM online_log
UNION ALL
SELECT 'online_log' AS table_name, 'action' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(action IS NULL) AS BIGINT) AS missing,
       CAST(0 AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM online_log)) AS BIGINT) AS repeated_rows
FROM online_log
UNION ALL
SELECT 'online_log' AS table_name, 'coupon_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(coupon_id IS NULL OR coupon_id = 'null') AS BIGINT) AS missing,
       CAST(count_if(NOT (coupon_id IS NULL OR coupon_id = 'null') AND NOT coalesce((regexp_full_match(coupon_id, '[0-9]+') OR coupon_id = 'fixed'), false)) AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM online_log)) AS BIGINT) AS repeated_rows
FROM online_log
UNION ALL
SELECT 'online_log' AS table_name, 'discount_rate' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(discount_rate IS NULL OR discount_rate = 'null') AS BIGINT) AS missing,
       CAST(count_if(NOT (discount_rate IS NULL OR discount_rate = 'null') AND NOT coalesce(((regexp_full_match(discount_rate, '\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*:\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*') AND TRY_CAST(split_part(discount_rate, ':', 1) AS DOUBLE) > 0) OR regexp_full_match(discount_rate, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') OR discount_rate = 'fixed'), false)) AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM online_log)) AS BIGINT) AS repeated_rows
FROM online_log
UNION ALL
SELECT 'online_log' AS table_name, 'date_received' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(date_received IS NULL OR date_received = 'null') AS BIGINT) AS missing,
       CAST(count_if(NOT (date_received IS NULL OR date_received = 'null') AND NOT coalesce((regexp_full_match(date_received, '[0-9]{8}') AND try_strptime(date_received, '%Y%m%d') IS NOT NULL), false)) AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM online_log)) AS BIGINT) AS repeated_rows
FROM online_log
UNION ALL
SELECT 'online_log' AS table_name, 'date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(date IS NULL OR date = 'null') AS BIGINT) AS missing,
       CAST(count_if(NOT (date IS NULL OR date = 'null') AND NOT coalesce((regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL), false)) AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM online_log)) AS BIGINT) AS repeated_rows
FROM online_log
UNION ALL
SELECT 'offline_log' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(user_id IS NULL) AS BIGINT) AS missing,
       CAST(0 AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offline_log)) AS BIGINT) AS repeated_rows
FROM offline_log
UNION ALL
SELECT 'offline_log' AS table_name, 'merchant_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(merchant_id IS NULL) AS BIGINT) AS missing,
       CAST(0 AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offline_log)) AS BIGINT) AS repeated_rows
FROM offline_log
UNION ALL
SELECT 'offline_log' AS table_name, 'coupon_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(coupon_id IS NULL) AS BIGINT) AS missing,
       CAST(count_if(NOT (coupon_id IS NULL) AND NOT coalesce((regexp_full_match(coupon_id, '[0-9]+')), false)) AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offline_log)) AS BIGINT) AS repeated_rows
FROM offline_log
UNION ALL
SELECT 'offline_log' AS table_name, 'discount_rate' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(discount_rate IS NULL) AS BIGINT) AS missing,
       CAST(count_if(NOT (discount_rate IS NULL) AND NOT coalesce(((regexp_full_match(discount_rate, '\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*:\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*') AND TRY_CAST(split_part(discount_rate, ':', 1) AS DOUBLE) > 0) OR regexp_full_match(discount_rate, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')), false)) AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offline_log)) AS BIGINT) AS repeated_rows
FROM offline_log
UNION ALL
SELECT 'offline_log' AS table_name, 'distance' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(distance IS NULL) AS BIGINT) AS missing,
       CAST(count_if(NOT (distance IS NULL) AND NOT coalesce(regexp_full_match(distance, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*'), false)) AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offline_log)) AS BIGINT) AS repeated_rows
FROM offline_log
UNION ALL
SELECT 'offline_log' AS table_name, 'date_received' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(date_received IS NULL) AS BIGINT) AS missing,
       CAST(count_if(NOT (date_received IS NULL) AND NOT coalesce((regexp_full_match(date_received, '[0-9]{8}') AND try_strptime(date_received, '%Y%m%d') IS NOT NULL), false)) AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offline_log)) AS BIGINT) AS repeated_rows
FROM offline_log
UNION ALL
SELECT 'offline_log' AS table_name, 'date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(date IS NULL) AS BIGINT) AS missing,
       CAST(count_if(NOT (date IS NULL) AND NOT coalesce((regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL), false)) AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offline_log)) AS BIGINT) AS repeated_rows
FROM offline_log
UNION ALL
SELECT 'scoring_log' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(user_id IS NULL) AS BIGINT) AS missing,
       CAST(0 AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scoring_log)) AS BIGINT) AS repeated_rows
FROM scoring_log
UNION ALL
SELECT 'scoring_log' AS table_name, 'merchant_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(merchant_id IS NULL) AS BIGINT) AS missing,
       CAST(0 AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scoring_log)) AS BIGINT) AS repeated_rows
FROM scoring_log
UNION ALL
SELECT 'scoring_log' AS table_name, 'coupon_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(coupon_id IS NULL) AS BIGINT) AS missing,
       CAST(count_if(NOT (coupon_id IS NULL) AND NOT coalesce((regexp_full_match(coupon_id, '[0-9]+')), false)) AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scoring_log)) AS BIGINT) AS repeated_rows
FROM scoring_log
UNION ALL
SELECT 'scoring_log' AS table_name, 'discount_rate' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(discount_rate IS NULL) AS BIGINT) AS missing,
       CAST(count_if(NOT (discount_rate IS NULL) AND NOT coalesce(((regexp_full_match(discount_rate, '\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*:\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*') AND TRY_CAST(split_part(discount_rate, ':', 1) AS DOUBLE) > 0) OR regexp_full_match(discount_rate, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')), false)) AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scoring_log)) AS BIGINT) AS repeated_rows
FROM scoring_log
UNION ALL
SELECT 'scoring_log' AS table_name, 'distance' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(distance IS NULL) AS BIGINT) AS missing,
       CAST(count_if(NOT (distance IS NULL) AND NOT coalesce(regexp_full_match(distance, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*'), false)) AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scoring_log)) AS BIGINT) AS repeated_rows
FROM scoring_log
UNION ALL
SELECT 'scoring_log' AS table_name, 'date_received' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(date_received IS NULL) AS BIGINT) AS missing,
       CAST(count_if(NOT (date_received IS NULL) AND NOT coalesce((regexp_full_match(date_received, '[0-9]{8}') AND try_strptime(date_received, '%Y%m%d') IS NOT NULL), false)) AS BIGINT) AS bad,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scoring_log)) AS BIGINT) AS repeated_rows
FROM scoring_log
