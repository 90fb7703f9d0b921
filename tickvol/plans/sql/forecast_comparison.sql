-- Every distinct label with both forecasts of its bucket.
SELECT l.row_id, l.target, n.target AS naive, b.target AS blended
FROM (SELECT DISTINCT concat(stock_id, '-', time_id) AS row_id, target FROM train_targets) l
LEFT JOIN ({naive}) n USING (row_id)
LEFT JOIN ({blended}) b USING (row_id)
