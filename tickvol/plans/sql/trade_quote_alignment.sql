-- Each cleaned training print with the latest cleaned snapshot at or before its second.
WITH t AS ({clean_trades}), b AS ({clean_book}),
m AS (
  SELECT t.seq, t.stock_id, t.time_id, t.seconds_in_bucket, t.price, t.size,
    arg_max(b.seq, (b.seconds_in_bucket, b.seq)) AS quote_seq
  FROM t LEFT JOIN b ON b.stock_id = t.stock_id AND b.time_id = t.time_id
    AND b.seconds_in_bucket <= t.seconds_in_bucket
  GROUP BY ALL
)
SELECT m.seq, m.stock_id, m.time_id, m.seconds_in_bucket, m.price, m.size, m.quote_seq,
  b.bid_price1, b.ask_price1, (b.bid_price1 + b.ask_price1) / 2 AS mid_price,
  b.ask_price1 / nullif(b.bid_price1, 0) - 1 AS relative_spread,
  CASE WHEN m.price / nullif((b.bid_price1 + b.ask_price1) / 2, 0) > 0
       THEN ln(m.price / nullif((b.bid_price1 + b.ask_price1) / 2, 0)) END AS log_price_vs_mid
FROM m LEFT JOIN b ON b.seq = m.quote_seq
