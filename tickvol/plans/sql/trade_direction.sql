-- Which side started each print: by the mid quoted before its second, else by the last price change.
WITH t AS ({clean_trades}), b AS ({clean_book}), m AS (
  SELECT t.seq, round(arg_max((b.bid_price1 + b.ask_price1) / 2, (b.seconds_in_bucket, b.seq)), 9) AS mid
  FROM t LEFT JOIN b ON b.stock_id = t.stock_id AND b.time_id = t.time_id
    AND b.seconds_in_bucket < t.seconds_in_bucket AND b.bid_price1 + b.ask_price1 IS NOT NULL
  GROUP BY t.seq
), e AS (
  SELECT t.seq, round(arg_max(o.price, (o.seconds_in_bucket, o.seq)), 9) AS other
  FROM t LEFT JOIN t o ON o.stock_id = t.stock_id AND o.time_id = t.time_id
    AND (o.seconds_in_bucket, o.seq) < (t.seconds_in_bucket, t.seq) AND round(o.price, 9) <> round(t.price, 9)
  GROUP BY t.seq
)
SELECT t.seq, stock_id, time_id, seconds_in_bucket, price, size,
  CASE WHEN round(price, 9) <> mid THEN sign(round(price, 9) - mid)
       WHEN other IS NOT NULL THEN sign(round(price, 9) - other) ELSE 0 END::INTEGER AS side,
  CASE WHEN round(price, 9) <> mid THEN 'quote' WHEN other IS NOT NULL THEN 'tick' ELSE 'none' END AS rule
FROM t JOIN m USING (seq) JOIN e USING (seq)
