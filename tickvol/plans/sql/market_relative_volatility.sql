-- Each bucket's realized volatility next to the mean of all stocks in the same time_id.
WITH f AS (
  SELECT CAST(split_part(row_id, '-', 1) AS INT) AS stock_id,
    CAST(split_part(row_id, '-', 2) AS INT) AS time_id, target AS v
  FROM ({naive})
), m AS (SELECT time_id, count(*) AS n_stocks, avg(v) AS market FROM f GROUP BY time_id)
SELECT stock_id, time_id, v AS realized_volatility, n_stocks, market AS market_volatility,
  CASE WHEN market <> 0 THEN v / market END AS relative_volatility
FROM f JOIN m USING (time_id)
