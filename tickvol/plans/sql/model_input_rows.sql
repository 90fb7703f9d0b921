-- Design matrix rows: the nine training features in model order, nulls as -999.
WITH t AS ({training})
SELECT stock_id, time_id, target AS label,
  [coalesce(log_return1, -999), coalesce(bas, -999), coalesce(log_return2, -999),
   coalesce(log_return_bid_price1, -999), coalesce(log_return_ask_price1, -999),
   coalesce(log_return_bid_size1, -999), coalesce(log_return_ask_size1, -999),
   coalesce(log_ask_1_div_bid_1, -999), coalesce(log_ask_1_div_bid_1_size, -999)]::DOUBLE[] AS features
FROM t
