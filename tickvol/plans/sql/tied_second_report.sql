-- Snapshots sharing a second, per bucket of the cleaned book.
WITH s AS (SELECT stock_id, time_id, seconds_in_bucket, count(*) AS k FROM ({clean}) b GROUP BY ALL)
SELECT stock_id, time_id, sum(k)::BIGINT AS n_snapshots, count(*) AS n_seconds,
  (sum(k) - count(*))::BIGINT AS n_tied, max(k) AS max_per_second
FROM s GROUP BY stock_id, time_id
