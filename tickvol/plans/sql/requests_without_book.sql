-- Distinct requests whose bucket has no placeable test snapshot.
SELECT DISTINCT row_id, stock_id, time_id FROM test_requests q
WHERE NOT EXISTS (SELECT 1 FROM book_test b WHERE b.stock_id = q.stock_id AND b.time_id = q.time_id
                  AND b.seconds_in_bucket BETWEEN 0 AND 599)
