-- Features of both splits with a split column.
SELECT 'train' AS split, * FROM ({train}) a
UNION ALL
SELECT 'test' AS split, * FROM ({test}) b
