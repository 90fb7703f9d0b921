-- Per stock and minute of the bucket: mean and largest per-bucket RV of that minute's
-- pooled-WAP returns, each return placed in the minute of its snapshot.
WITH b AS ({clean}), w AS (
  SELECT stock_id, time_id, seconds_in_bucket, seq,
    ((bid_price1 * ask_size1 + ask_price1 * bid_size1) + (bid_price2 * ask_size2 + ask_price2 * bid_size2))
      / nullif(CAST((bid_size1 + ask_size1) + (bid_size2 + ask_size2) AS DOUBLE), 0) AS wap
  FROM b
), r AS (
  SELECT stock_id, time_id, CAST(floor(seconds_in_bucket / 60) AS INTEGER) AS minute,
    CASE WHEN wap > 0 THEN ln(wap) END
      - lag(CASE WHEN wap > 0 THEN ln(wap) END)
          OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq) AS r
  FROM w
), m AS (
  SELECT stock_id, time_id, minute, sqrt(sum(r * r)) AS rv
  FROM r WHERE r IS NOT NULL GROUP BY stock_id, time_id, minute
)
SELECT stock_id, minute, count(*) AS n_buckets, avg(rv) AS mean_rv, max(rv) AS max_rv
FROM m GROUP BY stock_id, minute
