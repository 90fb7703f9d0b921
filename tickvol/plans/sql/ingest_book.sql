-- Placeable distinct snapshots of both splits.
SELECT 'train' AS split, * FROM ({clean_train}) a
UNION ALL
SELECT 'test' AS split, * FROM ({clean_test}) b
