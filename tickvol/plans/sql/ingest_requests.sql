-- Distinct requests whose row id matches their bucket.
SELECT DISTINCT row_id, stock_id, time_id FROM test_requests
WHERE stock_id IS NOT NULL AND time_id IS NOT NULL AND row_id IS NOT NULL
  AND row_id = CAST(stock_id AS VARCHAR) || '-' || CAST(time_id AS VARCHAR)
