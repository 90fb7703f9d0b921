-- How 60-second moves of the mid follow the signed root sizes of the prints.
WITH m AS ({moves}), f AS (
  SELECT stock_id, time_id, seconds_in_bucket // 60 AS i, sum(side * sqrt(size)) AS flow
  FROM ({sides}) WHERE size > 0 GROUP BY ALL
), j AS (
  SELECT m.stock_id, m.move, coalesce(f.flow, 0) AS flow FROM m LEFT JOIN f USING (stock_id, time_id, i)
)
SELECT stock_id, count(*) AS n_intervals,
  CASE WHEN min(flow) < max(flow) THEN regr_slope(move, flow) END AS impact,
  CASE WHEN min(flow) < max(flow) AND min(move) < max(move) THEN corr(move, flow) ** 2 END AS r2
FROM j GROUP BY stock_id
