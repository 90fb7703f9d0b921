-- book_returns rows with their own bucket's realized volatility.
WITH r AS ({returns})
SELECT *, sqrt(sum(log_return * log_return) OVER (PARTITION BY stock_id, time_id)) AS realized_volatility
FROM r
