-- Distinct labels left-joined to the nine training features.
WITH f AS ({features}), y AS (SELECT DISTINCT * FROM train_targets)
SELECT y.stock_id, y.time_id, y.target,
  f.log_return1, f.bas, f.log_return2, f.log_return_bid_price1, f.log_return_ask_price1,
  f.log_return_bid_size1, f.log_return_ask_size1, f.log_ask_1_div_bid_1, f.log_ask_1_div_bid_1_size
FROM y LEFT JOIN f USING (stock_id, time_id)
