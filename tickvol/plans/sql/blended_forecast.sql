-- 0.6 RV of level-mean WAP returns + 0.4 RV of pooled WAP returns per training bucket;
-- snapshots are dropped where the level-mean return is null.
WITH b AS (
  SELECT DISTINCT * FROM book_train
  WHERE stock_id IS NOT NULL AND time_id IS NOT NULL AND seconds_in_bucket BETWEEN 0 AND 599
), w AS (
  SELECT stock_id, time_id, seconds_in_bucket, seq,
    ((bid_price1 * ask_size1 + ask_price1 * bid_size1) / nullif(CAST(bid_size1 + ask_size1 AS DOUBLE), 0)
     + (bid_price2 * ask_size2 + ask_price2 * bid_size2) / nullif(CAST(bid_size2 + ask_size2 AS DOUBLE), 0)) / 2 AS wap1,
    ((bid_price1 * ask_size1 + ask_price1 * bid_size1) + (bid_price2 * ask_size2 + ask_price2 * bid_size2))
      / nullif(CAST((bid_size1 + ask_size1) + (bid_size2 + ask_size2) AS DOUBLE), 0) AS wap2
  FROM b
), l AS (
  SELECT *, CASE WHEN wap1 > 0 THEN ln(wap1) END AS l1, CASE WHEN wap2 > 0 THEN ln(wap2) END AS l2 FROM w
), r AS (
  SELECT stock_id, time_id,
    l1 - lag(l1) OVER o AS r1,
    l2 - lag(l2) OVER o AS r2
  FROM l
  WINDOW o AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq)
)
SELECT CAST(stock_id AS VARCHAR) || '-' || CAST(time_id AS VARCHAR) AS row_id,
       6e-1 * sqrt(coalesce(sum(r1 * r1), 0)) + 4e-1 * sqrt(coalesce(sum(r2 * r2), 0)) AS target
FROM r
WHERE r1 IS NOT NULL
GROUP BY stock_id, time_id
