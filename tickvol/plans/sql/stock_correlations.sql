-- Correlation of every pair of stocks from 60-second returns on a common clock.
WITH m AS ({moves}), p AS (
  SELECT a.stock_id AS stock_a, b.stock_id AS stock_b, count(*) AS n_returns,
    sum(a.move * b.move) AS covariation, sum(a.move * a.move) AS aa, sum(b.move * b.move) AS bb
  FROM m a JOIN m b ON a.time_id = b.time_id AND a.i = b.i AND a.stock_id < b.stock_id
  GROUP BY ALL
)
SELECT stock_a, stock_b, n_returns, covariation,
  CASE WHEN aa > 0 AND bb > 0 THEN greatest(-1, least(1, covariation / sqrt(aa * bb))) END AS correlation
FROM p
