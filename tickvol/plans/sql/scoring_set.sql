-- Distinct requests left-joined to the nine test features, missing values -999.
WITH f AS ({features}), q AS (SELECT DISTINCT * FROM test_requests)
SELECT q.row_id, q.stock_id, q.time_id,
  coalesce(f.log_return1, -999) AS log_return1, coalesce(f.bas, -999) AS bas,
  coalesce(f.log_return2, -999) AS log_return2,
  coalesce(f.log_return_bid_price1, -999) AS log_return_bid_price1,
  coalesce(f.log_return_ask_price1, -999) AS log_return_ask_price1,
  coalesce(f.log_return_bid_size1, -999) AS log_return_bid_size1,
  coalesce(f.log_return_ask_size1, -999) AS log_return_ask_size1,
  coalesce(f.log_ask_1_div_bid_1, -999) AS log_ask_1_div_bid_1,
  coalesce(f.log_ask_1_div_bid_1_size, -999) AS log_ask_1_div_bid_1_size
FROM q LEFT JOIN f USING (stock_id, time_id)
