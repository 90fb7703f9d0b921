-- Realized and bipower variation of each training bucket's returns, and the share of jumps.
WITH b AS ({clean}), w AS (
  SELECT stock_id, time_id, seconds_in_bucket, seq,
    ((bid_price1 * ask_size1 + ask_price1 * bid_size1) + (bid_price2 * ask_size2 + ask_price2 * bid_size2))
      / nullif((bid_size1 + ask_size1) + (bid_size2 + ask_size2), 0) AS wap
  FROM b
), r AS (
  SELECT *, CASE WHEN wap > 0 THEN ln(wap) END - lag(CASE WHEN wap > 0 THEN ln(wap) END)
    OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq) AS r
  FROM w
), p AS (
  SELECT *, lag(r) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq) AS before
  FROM r WHERE r IS NOT NULL
), v AS (
  SELECT stock_id, time_id, count(*) AS n_returns, sum(r * r) AS realized_variance,
    pi() / 2 * sum(abs(r) * abs(before)) AS bipower_variation
  FROM p GROUP BY ALL
)
SELECT *, CASE WHEN n_returns > 1 AND realized_variance > 0
  THEN greatest(0, 1 - bipower_variation / realized_variance) END AS jump_share
FROM v
