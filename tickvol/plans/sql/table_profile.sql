-- Type, row count and present values of every column of the six input tables.
WITH c AS (
  SELECT lower(table_name) AS table_name, lower(column_name) AS column_name,
    CAST(ordinal_position AS INTEGER) AS position,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                   WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS dtype
  FROM information_schema.columns
  WHERE table_name IN ('book_train', 'trade_train', 'train_targets', 'book_test', 'trade_test', 'test_requests')
), n AS ({counts})
SELECT c.table_name, c.column_name, c.position, c.dtype, n.n_rows, n.n_present
FROM c JOIN n USING (table_name, column_name)
