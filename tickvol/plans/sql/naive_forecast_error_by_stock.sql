-- Per stock accuracy of the naive forecast against the distinct labels.
WITH f AS ({naive}), y AS (SELECT DISTINCT * FROM train_targets),
m AS (
  SELECT y.stock_id, y.target, f.target AS prediction
  FROM y JOIN f ON CAST(y.stock_id AS VARCHAR) || '-' || CAST(y.time_id AS VARCHAR) = f.row_id
), a AS (SELECT stock_id, avg(target) AS ybar FROM m GROUP BY stock_id)
SELECT m.stock_id, count(*) AS n_matched,
  count(*) FILTER (WHERE target = 0) AS n_skipped,
  sqrt(avg(CASE WHEN target <> 0 THEN ((target - prediction) / target) ^ 2 END)) AS rmspe,
  CASE WHEN sum((target - ybar) ^ 2) > 0
       THEN 1 - sum((target - prediction) ^ 2) / sum((target - ybar) ^ 2) END AS r2
FROM m JOIN a USING (stock_id)
GROUP BY m.stock_id
