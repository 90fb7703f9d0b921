-- Naive forecast of each distinct request whose test bucket keeps a return.
WITH f AS ({naive_test})
SELECT DISTINCT r.row_id, f.target
FROM test_requests r JOIN f ON CAST(r.stock_id AS VARCHAR) || '-' || CAST(r.time_id AS VARCHAR) = f.row_id
