-- The quotes standing at each second from a bucket's first snapshot on.
WITH b AS ({clean}),
grid AS (
  SELECT stock_id, time_id, unnest(range(min(seconds_in_bucket), 600)) AS s
  FROM b GROUP BY stock_id, time_id
), latest AS (
  SELECT * FROM b
  QUALIFY row_number() OVER (PARTITION BY stock_id, time_id, seconds_in_bucket ORDER BY seq DESC) = 1
), counts AS (
  SELECT stock_id, time_id, seconds_in_bucket AS s, count(*) AS n FROM b GROUP BY ALL
)
SELECT g.stock_id, g.time_id, CAST(g.s AS INTEGER) AS seconds_in_bucket,
  l.bid_price1, l.ask_price1, l.bid_price2, l.ask_price2,
  l.bid_size1, l.ask_size1, l.bid_size2, l.ask_size2,
  l.seconds_in_bucket AS snapshot_second, coalesce(c.n, 0) AS n_snapshots
FROM grid g
ASOF JOIN latest l
  ON g.stock_id = l.stock_id AND g.time_id = l.time_id AND g.s >= l.seconds_in_bucket
LEFT JOIN counts c ON g.stock_id = c.stock_id AND g.time_id = c.time_id AND g.s = c.s
