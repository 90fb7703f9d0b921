-- Per stock distribution of per-bucket realized volatility.
WITH f AS ({naive})
SELECT CAST(split_part(row_id, '-', 1) AS INTEGER) AS stock_id, count(*) AS n_buckets,
  avg(target) AS mean_rv, median(target) AS median_rv, stddev_samp(target) AS std_rv,
  min(target) AS min_rv, max(target) AS max_rv
FROM f GROUP BY 1
