-- RV of pooled-WAP returns over each training bucket and over the returns of its
-- snapshots at second 300 or later.
WITH b AS ({clean}), w AS (
  SELECT stock_id, time_id, seconds_in_bucket, seq,
    ((bid_price1 * ask_size1 + ask_price1 * bid_size1) + (bid_price2 * ask_size2 + ask_price2 * bid_size2))
      / nullif(CAST((bid_size1 + ask_size1) + (bid_size2 + ask_size2) AS DOUBLE), 0) AS wap
  FROM b
), r AS (
  SELECT stock_id, time_id, seconds_in_bucket,
    CASE WHEN wap > 0 THEN ln(wap) END
      - lag(CASE WHEN wap > 0 THEN ln(wap) END)
          OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq) AS r
  FROM w
)
SELECT stock_id, time_id, count(r) AS n_returns, sqrt(coalesce(sum(r * r), 0)) AS rv,
  count(r) FILTER (WHERE seconds_in_bucket >= 300) AS n_returns_late,
  sqrt(coalesce(sum(r * r) FILTER (WHERE seconds_in_bucket >= 300), 0)) AS rv_late
FROM r GROUP BY stock_id, time_id
HAVING count(r) > 0
