-- Nine book features of each training bucket next to its fourteen trade statistics.
WITH f AS ({features}), t AS ({trades})
SELECT f.*, t.* EXCLUDE (stock_id, time_id) FROM f LEFT JOIN t USING (stock_id, time_id)
