-- Crossed quotes, inverted levels and zero sizes per bucket of the cleaned book.
WITH b AS ({clean})
SELECT stock_id, time_id, count(*) AS n_snapshots,
  count(*) FILTER (WHERE bid_price1 >= ask_price1) AS n_crossed,
  count(*) FILTER (WHERE bid_price2 > bid_price1 OR ask_price2 < ask_price1) AS n_level_inverted,
  count(*) FILTER (WHERE bid_size1 = 0 OR ask_size1 = 0 OR bid_size2 = 0 OR ask_size2 = 0) AS n_zero_size
FROM b GROUP BY stock_id, time_id
