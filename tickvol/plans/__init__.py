"""End-to-end jobs over a data root holding the six market tables as <name>.parquet."""
