-- The naive forecast scored on the holdout buckets.
WITH h AS (SELECT * FROM ({holdout}) x WHERE part = 'holdout'),
y AS (SELECT DISTINCT * FROM train_targets),
f AS ({naive}),
m AS (
  SELECT y.target, f.target AS prediction
  FROM h JOIN y USING (stock_id, time_id)
  LEFT JOIN f ON CAST(h.stock_id AS VARCHAR) || '-' || CAST(h.time_id AS VARCHAR) = f.row_id
), p AS (SELECT * FROM m WHERE prediction IS NOT NULL)
SELECT (SELECT count(*) FROM m) AS n_holdout,
  (SELECT count(*) FROM m WHERE prediction IS NULL) AS n_missing,
  count(*) FILTER (WHERE target = 0) AS n_skipped,
  sqrt(avg(CASE WHEN target <> 0 THEN ((target - prediction) / target) ^ 2 END)) AS rmspe,
  CASE WHEN sum((target - (SELECT avg(target) FROM p)) ^ 2) > 0
       THEN 1 - sum((target - prediction) ^ 2) / sum((target - (SELECT avg(target) FROM p)) ^ 2) END AS r2
FROM p
