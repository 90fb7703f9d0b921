-- Stocks with labels or requests, and whether each has placeable book rows per split.
WITH s AS (SELECT stock_id FROM train_targets UNION SELECT stock_id FROM test_requests)
SELECT s.stock_id,
  s.stock_id IN (SELECT stock_id FROM train_targets) AS in_targets,
  s.stock_id IN (SELECT stock_id FROM test_requests) AS in_requests,
  s.stock_id IN (SELECT stock_id FROM book_train WHERE time_id IS NOT NULL AND seconds_in_bucket BETWEEN 0 AND 599) AS has_train_book,
  s.stock_id IN (SELECT stock_id FROM book_test WHERE time_id IS NOT NULL AND seconds_in_bucket BETWEEN 0 AND 599) AS has_test_book
FROM s
