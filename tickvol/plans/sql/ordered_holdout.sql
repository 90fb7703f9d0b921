-- The last ceil(0.2 n) distinct labels by (stock_id, time_id) are held out.
WITH y AS (SELECT DISTINCT stock_id, time_id FROM train_targets),
r AS (SELECT *, row_number() OVER (ORDER BY stock_id, time_id) AS pos, count(*) OVER () AS n FROM y)
SELECT stock_id, time_id,
  CASE WHEN pos > n - CAST(ceil(n * 2 / 10.0) AS BIGINT) THEN 'holdout' ELSE 'train' END AS part
FROM r
