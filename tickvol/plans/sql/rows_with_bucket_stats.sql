-- Each cleaned snapshot with its bucket's twelve price statistics.
WITH b AS ({clean}), s AS ({stats})
SELECT b.*, s.* EXCLUDE (stock_id, time_id) FROM b JOIN s USING (stock_id, time_id)
