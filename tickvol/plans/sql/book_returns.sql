-- Snapshots with a pooled-WAP log return within their bucket, with the bucket row id.
WITH b AS ({clean}), w AS (
  SELECT *, ((bid_price1 * ask_size1 + ask_price1 * bid_size1) + (bid_price2 * ask_size2 + ask_price2 * bid_size2))
      / nullif(CAST((bid_size1 + ask_size1) + (bid_size2 + ask_size2) AS DOUBLE), 0) AS wap
  FROM b
), r AS (
  SELECT *, CASE WHEN wap > 0 THEN ln(wap) END
      - lag(CASE WHEN wap > 0 THEN ln(wap) END) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq) AS log_return
  FROM w
)
SELECT stock_id, time_id, seconds_in_bucket, bid_price1, ask_price1, bid_price2, ask_price2,
  bid_size1, ask_size1, bid_size2, ask_size2, seq, wap, log_return,
  CAST(stock_id AS VARCHAR) || '-' || CAST(time_id AS VARCHAR) AS row_id
FROM r WHERE log_return IS NOT NULL
