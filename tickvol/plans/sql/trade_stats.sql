-- Fourteen statistics per bucket of the cleaned training prints.
WITH t AS (
  SELECT DISTINCT * FROM trade_train
  WHERE stock_id IS NOT NULL AND time_id IS NOT NULL AND seconds_in_bucket BETWEEN 0 AND 599
)
SELECT stock_id, time_id,
  avg(seconds_in_bucket) AS mean_sec_in_bucket, avg(price) AS mean_price,
  avg(size) AS mean_size, avg(order_count) AS mean_order,
  max(seconds_in_bucket) AS max_sec_in_bucket, max(price) AS max_price,
  max(size) AS max_size, max(order_count) AS max_order,
  min(seconds_in_bucket) AS min_sec_in_bucket, min(price) AS min_price,
  median(CAST(seconds_in_bucket AS DOUBLE)) AS median_sec_in_bucket, median(price) AS median_price,
  median(CAST(size AS DOUBLE)) AS median_size, median(CAST(order_count AS DOUBLE)) AS median_order
FROM t GROUP BY stock_id, time_id
