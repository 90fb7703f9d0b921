-- Per feature, its distribution in the training and the test feature tables.
WITH f AS ({features}), u AS (
  SELECT * FROM f UNPIVOT (value FOR feature IN (log_return1, bas, log_return2,
    log_return_bid_price1, log_return_ask_price1, log_return_bid_size1, log_return_ask_size1,
    log_ask_1_div_bid_1, log_ask_1_div_bid_1_size))
), s AS (
  SELECT feature,
    count(value) FILTER (WHERE split = 'train') AS n_train,
    count(value) FILTER (WHERE split = 'test') AS n_test,
    avg(value) FILTER (WHERE split = 'train') AS mean_train,
    avg(value) FILTER (WHERE split = 'test') AS mean_test,
    stddev_samp(value) FILTER (WHERE split = 'train') AS std_train,
    stddev_samp(value) FILTER (WHERE split = 'test') AS std_test,
    min(value) FILTER (WHERE split = 'train') AS min_train,
    max(value) FILTER (WHERE split = 'train') AS max_train,
    min(value) FILTER (WHERE split = 'test') AS min_test,
    max(value) FILTER (WHERE split = 'test') AS max_test
  FROM u GROUP BY feature
)
SELECT *, CASE WHEN std_train > 0 THEN (mean_test - mean_train) / std_train END AS standardized_shift
FROM s
