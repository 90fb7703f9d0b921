-- Snapshot and print counts and first and last second per split and bucket.
WITH v AS (
  SELECT 'train' AS split, stock_id, time_id, seconds_in_bucket, 1 AS bk FROM ({clean_book_train}) a
  UNION ALL SELECT 'test', stock_id, time_id, seconds_in_bucket, 1 FROM ({clean_book_test}) b
  UNION ALL SELECT 'train', stock_id, time_id, seconds_in_bucket, 0 FROM ({clean_trade_train}) c
  UNION ALL SELECT 'test', stock_id, time_id, seconds_in_bucket, 0 FROM ({clean_trade_test}) d
)
SELECT split, stock_id, time_id, count(*) FILTER (WHERE bk = 1) AS n_snapshots,
  count(*) FILTER (WHERE bk = 0) AS n_trades, min(seconds_in_bucket) AS first_second,
  max(seconds_in_bucket) AS last_second
FROM v GROUP BY split, stock_id, time_id
