-- Distinct unplaceable snapshots of both splits, with the reason.
WITH r AS (
  SELECT DISTINCT 'train' AS split, * FROM book_train
  UNION ALL SELECT DISTINCT 'test', * FROM book_test
)
SELECT split,
  CASE WHEN stock_id IS NULL OR time_id IS NULL OR seconds_in_bucket IS NULL THEN 'null_key'
       ELSE 'second_out_of_range' END AS reason,
  stock_id, time_id, seconds_in_bucket, bid_price1, ask_price1, bid_price2, ask_price2,
  bid_size1, ask_size1, bid_size2, ask_size2, seq
FROM r
WHERE NOT (stock_id IS NOT NULL AND time_id IS NOT NULL AND seconds_in_bucket IS NOT NULL
           AND seconds_in_bucket BETWEEN 0 AND 599)
