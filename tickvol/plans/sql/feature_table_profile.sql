-- Fill and range of each training feature.
WITH f AS ({features}), u AS (
  SELECT * FROM f UNPIVOT INCLUDE NULLS (v FOR feature IN (log_return1, bas, log_return2,
    log_return_bid_price1, log_return_ask_price1, log_return_bid_size1, log_return_ask_size1,
    log_ask_1_div_bid_1, log_ask_1_div_bid_1_size))
)
SELECT feature, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
  count(*) FILTER (WHERE v = 0) AS n_zero, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM u GROUP BY feature
