-- Per-snapshot WAPs, relative spread and log price and size ratios.
WITH b AS ({clean})
SELECT seq, stock_id, time_id, seconds_in_bucket,
  ((bid_price1 * ask_size1 + ask_price1 * bid_size1) / nullif(CAST(bid_size1 + ask_size1 AS DOUBLE), 0)
   + (bid_price2 * ask_size2 + ask_price2 * bid_size2) / nullif(CAST(bid_size2 + ask_size2 AS DOUBLE), 0)) / 2 AS wap1,
  ((bid_price1 * ask_size1 + ask_price1 * bid_size1) + (bid_price2 * ask_size2 + ask_price2 * bid_size2))
    / nullif(CAST((bid_size1 + ask_size1) + (bid_size2 + ask_size2) AS DOUBLE), 0) AS wap2,
  least(ask_price1, ask_price2) / nullif(greatest(bid_price1, bid_price2), 0) - 1 AS bas,
  CASE WHEN ask_price1 / nullif(bid_price1, 0) > 0 THEN ln(ask_price1 / nullif(bid_price1, 0)) END AS log_ask_1_div_bid_1,
  CASE WHEN CAST(ask_size1 AS DOUBLE) / nullif(bid_size1, 0) > 0
       THEN ln(CAST(ask_size1 AS DOUBLE) / nullif(bid_size1, 0)) END AS log_ask_1_div_bid_1_size
FROM b
