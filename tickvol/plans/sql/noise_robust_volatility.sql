-- Volatility from prices 30 seconds apart, averaged over all 30 starting seconds.
WITH w AS ({priced}), ends AS (
  SELECT stock_id, time_id, min(s) AS start, arg_min(lp, (s, seq)) AS first, arg_max(lp, (s, seq)) AS last
  FROM w GROUP BY ALL HAVING count(*) > 1
), latest AS (
  SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY stock_id, time_id, s ORDER BY seq DESC) = 1
), grid AS (SELECT stock_id, time_id, unnest(range(start, 600)) AS s FROM ends
), series AS (
  SELECT g.stock_id, g.time_id, g.s % 30 AS o, g.s, l.lp
  FROM grid g ASOF JOIN latest l ON g.stock_id = l.stock_id AND g.time_id = l.time_id AND g.s >= l.s
  UNION ALL SELECT stock_id, time_id, unnest(range(30)), -1, first FROM ends
  UNION ALL SELECT stock_id, time_id, unnest(range(30)), 600, last FROM ends
), changes AS (
  SELECT *, lp - lag(lp) OVER (PARTITION BY stock_id, time_id, o ORDER BY s) AS d FROM series
)
SELECT stock_id, time_id, sqrt(sum(d * d) / 30) AS volatility FROM changes GROUP BY ALL
