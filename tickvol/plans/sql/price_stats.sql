-- Twelve bid and ask price statistics per bucket of the cleaned training book.
WITH b AS ({clean})
SELECT stock_id, time_id,
  min(bid_price1) AS bid_price1_min, avg(bid_price1) AS bid_price1_mean, median(bid_price1) AS bid_price1_median,
  max(bid_price2) AS bid_price2_max, avg(bid_price2) AS bid_price2_mean, median(bid_price2) AS bid_price2_median,
  min(ask_price1) AS ask_price1_min, avg(ask_price1) AS ask_price1_mean, median(ask_price1) AS ask_price1_median,
  max(ask_price2) AS ask_price2_max, avg(ask_price2) AS ask_price2_mean, median(ask_price2) AS ask_price2_median
FROM b GROUP BY stock_id, time_id
