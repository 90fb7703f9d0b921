-- Raw rows of one stock, optionally one bucket.
SELECT * FROM {table} WHERE {cond}
