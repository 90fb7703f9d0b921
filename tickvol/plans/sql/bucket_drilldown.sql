-- One bucket (the stock's first when none is named): first snapshot with a return, RV
-- over the snapshots with a return and their twelve price statistics.
WITH b AS (
  SELECT * FROM ({clean}) c
  WHERE stock_id = {stock_id} AND time_id = {time_id}
), w AS (
  SELECT *, ((bid_price1 * ask_size1 + ask_price1 * bid_size1) + (bid_price2 * ask_size2 + ask_price2 * bid_size2))
      / nullif(CAST((bid_size1 + ask_size1) + (bid_size2 + ask_size2) AS DOUBLE), 0) AS wap
  FROM b
), r AS (
  SELECT *, CASE WHEN wap > 0 THEN ln(wap) END
      - lag(CASE WHEN wap > 0 THEN ln(wap) END) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq) AS log_return
  FROM w
), k AS (SELECT * FROM r WHERE log_return IS NOT NULL)
SELECT stock_id, time_id,
  arg_min(seq, (seconds_in_bucket, seq)) AS seq,
  arg_min(seconds_in_bucket, (seconds_in_bucket, seq)) AS seconds_in_bucket,
  arg_min(wap, (seconds_in_bucket, seq)) AS wap,
  arg_min(log_return, (seconds_in_bucket, seq)) AS log_return,
  sqrt(sum(log_return * log_return)) AS realized_volatility,
  min(bid_price1) AS bid_price1_min, avg(bid_price1) AS bid_price1_mean, median(bid_price1) AS bid_price1_median,
  max(bid_price2) AS bid_price2_max, avg(bid_price2) AS bid_price2_mean, median(bid_price2) AS bid_price2_median,
  min(ask_price1) AS ask_price1_min, avg(ask_price1) AS ask_price1_mean, median(ask_price1) AS ask_price1_median,
  max(ask_price2) AS ask_price2_max, avg(ask_price2) AS ask_price2_mean, median(ask_price2) AS ask_price2_median
FROM k GROUP BY stock_id, time_id
