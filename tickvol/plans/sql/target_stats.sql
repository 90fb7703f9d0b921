-- Per stock summary of the distinct labels.
SELECT stock_id, avg(target) AS mean, median(target) AS median, stddev_samp(target) AS std,
  count(target) AS count, sum(target) AS sum
FROM (SELECT DISTINCT * FROM train_targets) y
GROUP BY stock_id
