-- Raw and distinct row counts per bucket of the training book.
WITH a AS (SELECT stock_id, time_id, count(*) AS n_rows FROM book_train GROUP BY ALL),
d AS (SELECT stock_id, time_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM book_train) x GROUP BY ALL)
SELECT stock_id, time_id, n_rows, n_distinct, n_rows - n_distinct AS n_repeats
FROM a JOIN d USING (stock_id, time_id)
