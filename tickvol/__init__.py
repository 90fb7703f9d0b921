"""tickvol: order-book volatility analytics on Spark.

Turns two-level order-book snapshots and trade prints into weighted average prices, spreads,
log returns and realized volatility per (stock_id, time_id) bucket, builds feature tables
and summary statistics from them, and trains, evaluates and applies gradient-boosted
volatility forecasts with Spark ML.

Layout:
  functions/  Column -> Column expressions (prices, ratios, metrics)
  operators/  DataFrame -> DataFrame building blocks (cleaning, returns, aggregates)
  sources/    readers, ingestion jobs, sinks and stored tables
  plans/      end-to-end jobs over a data root: forecasts, features, reports, models
  streaming/  Structured Streaming versions of the intake and forecast jobs
"""

KEYS = ("stock_id", "time_id")
