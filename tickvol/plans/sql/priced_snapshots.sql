SELECT *, ln(wap) AS lp FROM (
  SELECT stock_id, time_id, seconds_in_bucket AS s, seq,
    ((bid_price1 * ask_size1 + ask_price1 * bid_size1) + (bid_price2 * ask_size2 + ask_price2 * bid_size2))
      / nullif((bid_size1 + ask_size1) + (bid_size2 + ask_size2), 0) AS wap
  FROM ({clean})
) WHERE wap > 0
