-- Distinct labels whose bucket has no placeable training snapshot.
SELECT DISTINCT * FROM train_targets y
WHERE NOT EXISTS (SELECT 1 FROM book_train b WHERE b.stock_id = y.stock_id AND b.time_id = y.time_id
                  AND b.seconds_in_bucket BETWEEN 0 AND 599)
