-- Realized volatility of pooled-WAP log returns per training bucket.
WITH b AS (
  SELECT DISTINCT * FROM book_train
  WHERE stock_id IS NOT NULL AND time_id IS NOT NULL AND seconds_in_bucket BETWEEN 0 AND 599
), w AS (
  SELECT stock_id, time_id, seconds_in_bucket, seq,
    ((bid_price1 * ask_size1 + ask_price1 * bid_size1) + (bid_price2 * ask_size2 + ask_price2 * bid_size2))
      / nullif((bid_size1 + ask_size1) + (bid_size2 + ask_size2), 0) AS wap
  FROM b
), r AS (
  SELECT stock_id, time_id,
    CASE WHEN wap > 0 THEN ln(wap) END
      - lag(CASE WHEN wap > 0 THEN ln(wap) END)
          OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq) AS r
  FROM w
)
SELECT CAST(stock_id AS VARCHAR) || '-' || CAST(time_id AS VARCHAR) AS row_id,
       sqrt(sum(r * r)) AS target
FROM r
WHERE r IS NOT NULL
GROUP BY stock_id, time_id
