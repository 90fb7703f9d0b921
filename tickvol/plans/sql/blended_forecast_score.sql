-- Accuracy of the blended forecast against the distinct labels, over matched buckets.
WITH f AS ({blended}), y AS (SELECT DISTINCT * FROM train_targets),
m AS (
  SELECT y.target, f.target AS prediction
  FROM y JOIN f ON CAST(y.stock_id AS VARCHAR) || '-' || CAST(y.time_id AS VARCHAR) = f.row_id
)
SELECT count(*) AS n_matched,
  count(*) FILTER (WHERE target = 0) AS n_skipped,
  sqrt(avg(CASE WHEN target <> 0 THEN ((target - prediction) / target) ^ 2 END)) AS rmspe,
  CASE WHEN sum((target - (SELECT avg(target) FROM m)) ^ 2) > 0
       THEN 1 - sum((target - prediction) ^ 2) / sum((target - (SELECT avg(target) FROM m)) ^ 2) END AS r2
FROM m
