-- Per bucket of the cleaned training prints: counts, volume, VWAP and trade-price RV.
WITH t AS ({clean}), r AS (
  SELECT *, CASE WHEN price > 0 THEN ln(price) END
      - lag(CASE WHEN price > 0 THEN ln(price) END)
          OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq) AS r
  FROM t
)
SELECT stock_id, time_id, count(*) AS n_prints, sum(size)::BIGINT AS traded_size,
  sum(order_count)::BIGINT AS order_count,
  sum(price * size) / nullif(sum(size), 0) AS vwap,
  sqrt(coalesce(sum(r * r), 0)) AS trade_rv
FROM r GROUP BY stock_id, time_id
