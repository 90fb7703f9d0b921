-- One label per bucket.
SELECT DISTINCT stock_id, time_id, target FROM train_targets
WHERE stock_id IS NOT NULL AND time_id IS NOT NULL AND target IS NOT NULL
