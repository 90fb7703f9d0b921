-- Per-snapshot WAP returns within the bucket and level-1 quote log changes along the
-- stock's whole history, forward-filled over nulls.
WITH p AS ({prices}), b AS ({clean}),
j AS (
  SELECT b.*, p.wap1, p.wap2,
    last_value(b.bid_price1 IGNORE NULLS) OVER h AS f_bp,
    last_value(b.ask_price1 IGNORE NULLS) OVER h AS f_ap,
    last_value(CAST(b.bid_size1 AS DOUBLE) IGNORE NULLS) OVER h AS f_bs,
    last_value(CAST(b.ask_size1 AS DOUBLE) IGNORE NULLS) OVER h AS f_as
  FROM b JOIN p USING (seq)
  WINDOW h AS (PARTITION BY b.stock_id ORDER BY b.time_id, b.seconds_in_bucket, b.seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), q AS (
  SELECT *,
    CASE WHEN wap1 > 0 THEN ln(wap1) END AS l1, CASE WHEN wap2 > 0 THEN ln(wap2) END AS l2,
    f_bp / nullif(lag(f_bp) OVER s, 0) AS q_bp, f_ap / nullif(lag(f_ap) OVER s, 0) AS q_ap,
    f_bs / nullif(lag(f_bs) OVER s, 0) AS q_bs, f_as / nullif(lag(f_as) OVER s, 0) AS q_as
  FROM j
  WINDOW s AS (PARTITION BY stock_id ORDER BY time_id, seconds_in_bucket, seq)
)
SELECT seq, stock_id, time_id, seconds_in_bucket,
  l1 - lag(l1) OVER w AS log_return1,
  l2 - lag(l2) OVER w AS log_return2,
  CASE WHEN q_bp > 0 THEN ln(q_bp) END AS log_return_bid_price1,
  CASE WHEN q_ap > 0 THEN ln(q_ap) END AS log_return_ask_price1,
  CASE WHEN q_bs > 0 THEN ln(q_bs) END AS log_return_bid_size1,
  CASE WHEN q_as > 0 THEN ln(q_as) END AS log_return_ask_size1
FROM q
WINDOW w AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq)
