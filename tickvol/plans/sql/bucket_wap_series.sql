-- One bucket's WAP and log return series in snapshot order.
WITH b AS (
  SELECT * FROM ({clean}) c WHERE stock_id = {stock_id} AND time_id = {time_id}
), w AS (
  SELECT *, ((bid_price1 * ask_size1 + ask_price1 * bid_size1) + (bid_price2 * ask_size2 + ask_price2 * bid_size2))
      / nullif(CAST((bid_size1 + ask_size1) + (bid_size2 + ask_size2) AS DOUBLE), 0) AS wap
  FROM b
)
SELECT CAST(row_number() OVER o AS INTEGER) AS position, seq, seconds_in_bucket, bid_price1, bid_price2, wap,
  CASE WHEN wap > 0 THEN ln(wap) END - lag(CASE WHEN wap > 0 THEN ln(wap) END) OVER o AS log_return
FROM w
WINDOW o AS (ORDER BY seconds_in_bucket, seq)
