-- Nine per-bucket features of {book}, computed row by row with one window over each
-- {history} (the plain form that the bucket-summary plan must reproduce).
WITH b AS (
  SELECT DISTINCT * FROM {book}
  WHERE stock_id IS NOT NULL AND time_id IS NOT NULL AND seconds_in_bucket BETWEEN 0 AND 599
), d AS (
  SELECT *,
    bid_price1 * ask_size1 + ask_price1 * bid_size1 AS n1,
    bid_price2 * ask_size2 + ask_price2 * bid_size2 AS n2,
    CAST(bid_size1 + ask_size1 AS DOUBLE) AS v1,
    CAST(bid_size2 + ask_size2 AS DOUBLE) AS v2
  FROM b
), p AS (
  SELECT stock_id, time_id, seconds_in_bucket, seq,
    (n1 / nullif(v1, 0) + n2 / nullif(v2, 0)) / 2 AS wap1,
    (n1 + n2) / nullif(v1 + v2, 0) AS wap2,
    least(ask_price1, ask_price2) / nullif(greatest(bid_price1, bid_price2), 0) - 1 AS bas,
    ask_price1 / nullif(bid_price1, 0) AS pr,
    CAST(ask_size1 AS DOUBLE) / nullif(bid_size1, 0) AS sr,
    last_value(bid_price1 IGNORE NULLS) OVER h AS f_bp,
    last_value(ask_price1 IGNORE NULLS) OVER h AS f_ap,
    last_value(CAST(bid_size1 AS DOUBLE) IGNORE NULLS) OVER h AS f_bs,
    last_value(CAST(ask_size1 AS DOUBLE) IGNORE NULLS) OVER h AS f_as
  FROM d
  WINDOW h AS (PARTITION BY {history} ORDER BY time_id, seconds_in_bucket, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), l AS (
  SELECT *,
    CASE WHEN wap1 > 0 THEN ln(wap1) END AS lw1,
    CASE WHEN wap2 > 0 THEN ln(wap2) END AS lw2,
    f_bp / nullif(lag(f_bp) OVER s, 0) AS q_bp,
    f_ap / nullif(lag(f_ap) OVER s, 0) AS q_ap,
    f_bs / nullif(lag(f_bs) OVER s, 0) AS q_bs,
    f_as / nullif(lag(f_as) OVER s, 0) AS q_as
  FROM p
  WINDOW s AS (PARTITION BY {history} ORDER BY time_id, seconds_in_bucket, seq)
), r AS (
  SELECT stock_id, time_id, bas,
    lw1 - lag(lw1) OVER w AS r1,
    lw2 - lag(lw2) OVER w AS r2,
    CASE WHEN q_bp > 0 THEN ln(q_bp) END AS c_bp,
    CASE WHEN q_ap > 0 THEN ln(q_ap) END AS c_ap,
    CASE WHEN q_bs > 0 THEN ln(q_bs) END AS c_bs,
    CASE WHEN q_as > 0 THEN ln(q_as) END AS c_as,
    CASE WHEN pr > 0 THEN ln(pr) END AS lpr,
    CASE WHEN sr > 0 THEN ln(sr) END AS lsr
  FROM l
  WINDOW w AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq)
)
SELECT stock_id, time_id,
  sqrt(coalesce(sum(r1 * r1), 0)) AS log_return1,
  avg(bas) AS bas,
  sqrt(coalesce(sum(r2 * r2), 0)) AS log_return2,
  sqrt(coalesce(sum(c_bp * c_bp), 0)) AS log_return_bid_price1,
  sqrt(coalesce(sum(c_ap * c_ap), 0)) AS log_return_ask_price1,
  sqrt(coalesce(sum(c_bs * c_bs), 0)) AS log_return_bid_size1,
  sqrt(coalesce(sum(c_as * c_as), 0)) AS log_return_ask_size1,
  sqrt(coalesce(sum(lpr * lpr), 0)) AS log_ask_1_div_bid_1,
  sqrt(coalesce(sum(lsr * lsr), 0)) AS log_ask_1_div_bid_1_size
FROM r
GROUP BY stock_id, time_id
