-- Missing values per bucket and column of the raw training book.
WITH a AS (
  SELECT stock_id, time_id, count(*) AS n_rows,
    count(*) FILTER (WHERE seconds_in_bucket IS NULL) AS seconds_in_bucket,
    count(*) FILTER (WHERE bid_price1 IS NULL) AS bid_price1,
    count(*) FILTER (WHERE ask_price1 IS NULL) AS ask_price1,
    count(*) FILTER (WHERE bid_price2 IS NULL) AS bid_price2,
    count(*) FILTER (WHERE ask_price2 IS NULL) AS ask_price2,
    count(*) FILTER (WHERE bid_size1 IS NULL) AS bid_size1,
    count(*) FILTER (WHERE ask_size1 IS NULL) AS ask_size1,
    count(*) FILTER (WHERE bid_size2 IS NULL) AS bid_size2,
    count(*) FILTER (WHERE ask_size2 IS NULL) AS ask_size2,
    count(*) FILTER (WHERE seq IS NULL) AS seq
  FROM book_train GROUP BY stock_id, time_id
)
SELECT stock_id, time_id, column_name, n_rows, n_missing
FROM a UNPIVOT (n_missing FOR column_name IN (seconds_in_bucket, bid_price1, ask_price1, bid_price2,
  ask_price2, bid_size1, ask_size1, bid_size2, ask_size2, seq))
