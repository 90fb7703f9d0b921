-- Per stock coverage of labels by book buckets and of book buckets by labels.
WITH y AS (SELECT DISTINCT stock_id, time_id FROM train_targets),
k AS (SELECT DISTINCT stock_id, time_id FROM book_train
      WHERE stock_id IS NOT NULL AND time_id IS NOT NULL AND seconds_in_bucket BETWEEN 0 AND 599),
j AS (
  SELECT coalesce(y.stock_id, k.stock_id) AS stock_id, y.stock_id IS NOT NULL AS hl, k.stock_id IS NOT NULL AS hb
  FROM y FULL JOIN k USING (stock_id, time_id)
)
SELECT stock_id, count(*) FILTER (WHERE hl) AS n_labels, count(*) FILTER (WHERE hb) AS n_book_buckets,
  count(*) FILTER (WHERE hl AND NOT hb) AS n_labels_without_book,
  count(*) FILTER (WHERE hb AND NOT hl) AS n_book_without_label
FROM j GROUP BY stock_id
