-- Per training bucket with snapshots: level-1 depth against traded size.
WITH b AS ({clean_book}), t AS ({clean_trades}),
d AS (SELECT stock_id, time_id, count(*) AS n_snapshots, avg(bid_size1 + ask_size1) AS mean_level1_depth
      FROM b GROUP BY ALL),
f AS (SELECT stock_id, time_id, count(*) AS n_prints, sum(size)::BIGINT AS traded_size,
        sum(order_count)::BIGINT AS order_count FROM t GROUP BY ALL)
SELECT d.stock_id, d.time_id, d.n_snapshots, d.mean_level1_depth,
  coalesce(f.n_prints, 0) AS n_prints, coalesce(f.traded_size, 0)::BIGINT AS traded_size, f.order_count,
  coalesce(f.traded_size, 0) / nullif(d.mean_level1_depth, 0) AS turnover
FROM d LEFT JOIN f USING (stock_id, time_id)
