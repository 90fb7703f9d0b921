SELECT DISTINCT * FROM {book}
WHERE stock_id IS NOT NULL AND time_id IS NOT NULL AND seconds_in_bucket BETWEEN 0 AND 599
