"""Naive and blended volatility forecasts and their accuracy against the labels.

The naive forecast of a bucket's next-window volatility is the bucket's own realized
volatility of pooled-WAP log returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvol.functions.prices import row_id
from tickvol.operators import analogs, evaluation, intervals, volatility
from tickvol.plans.common import clean_trades, labels, placeable_book, requests
from tickvol.session import checkpointed


def naive_forecast(spark: SparkSession, root: str, column: str = "target") -> DataFrame:
    """``(row_id, <column>)`` for every training bucket with at least one return."""
    return volatility.naive_forecast(placeable_book(spark, root), column)


def blended_forecast(spark: SparkSession, root: str, column: str = "target") -> DataFrame:
    """``(row_id, <column>)``: 0.6 RV of the level-mean WAP + 0.4 RV of the pooled WAP."""
    return volatility.blended_forecast(placeable_book(spark, root), column=column)


def forecast_comparison(
    spark: SparkSession, root: str, naive: str = "naive", blended: str = "blended"
) -> DataFrame:
    """Every label next to both forecasts of its bucket, in columns of the given names; null
    where a bucket has no such forecast."""
    forecasts = volatility.bucket_forecasts(placeable_book(spark, root))
    return labels(spark, root).join(forecasts, ["stock_id", "time_id"], "left").select(
        row_id().alias("row_id"),
        "target",
        F.col("naive").alias(naive),
        F.col("blended").alias(blended),
    )


def naive_request_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The naive forecast of each requested bucket that has test snapshots with a return."""
    rv = volatility.bucket_volatility(placeable_book(spark, root, "test"))
    return (
        requests(spark, root)
        .select("row_id", "stock_id", "time_id")
        .join(rv, ["stock_id", "time_id"], "inner")
        .select("row_id", F.col("rv").alias("target"))
    )


def analog_forecast(spark: SparkSession, root: str, neighbours: int = 10) -> DataFrame:
    """Forecast of each requested bucket without a model: the mean label of its stock at the
    training times whose market-wide volatility looked most alike."""
    past, now = (
        checkpointed(spark, volatility.bucket_volatility(placeable_book(spark, root, split)))
        for split in ("train", "test")
    )
    return analogs.analog_forecast(past, labels(spark, root), now, requests(spark, root), neighbours)


def naive_forecast_score(spark: SparkSession, root: str) -> DataFrame:
    """``n_matched, n_skipped, rmspe, r2`` of the naive forecast over labelled buckets."""
    rv = volatility.bucket_volatility(placeable_book(spark, root))
    pairs = evaluation.matched(labels(spark, root), rv, "rv")
    return evaluation.score(pairs)


def blended_forecast_score(spark: SparkSession, root: str) -> DataFrame:
    """``n_matched, n_skipped, rmspe, r2`` of the blended forecast over labelled buckets."""
    blend = volatility.bucket_blend(placeable_book(spark, root))
    pairs = evaluation.matched(labels(spark, root), blend, "blend")
    return evaluation.score(pairs)


def naive_forecast_error_by_stock(spark: SparkSession, root: str) -> DataFrame:
    """Per stock: ``n_matched, n_skipped, rmspe, r2`` of the naive forecast."""
    rv = volatility.bucket_volatility(placeable_book(spark, root))
    pairs = evaluation.matched(labels(spark, root), rv, "rv")
    return evaluation.score(pairs, by=["stock_id"])


def late_window_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per training bucket: RV over the whole bucket and over its last 300 seconds."""
    return volatility.window_volatility(placeable_book(spark, root), from_second=300)


def jump_share(spark: SparkSession, root: str) -> DataFrame:
    """Per training bucket: how much of its variance came from sudden jumps, which fade faster
    than steady volatility."""
    return volatility.jump_share(placeable_book(spark, root))


def noise_robust_volatility(spark: SparkSession, root: str, step: int = 30) -> DataFrame:
    """Volatility per training bucket from prices ``step`` seconds apart, which flickering quotes
    don't inflate."""
    return volatility.sampled_volatility(placeable_book(spark, root), step)


def stock_correlations(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """Correlation of every pair of stocks from returns on a common clock."""
    return intervals.stock_correlations(placeable_book(spark, root), seconds)


def trade_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per training bucket with prints: print count, traded size, orders, VWAP and the
    realized volatility of trade prices."""
    return volatility.trade_volatility(clean_trades(spark, root))


def intraday_volatility_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per stock and minute of the bucket: how volatile that minute is across buckets."""
    return volatility.intraday_profile(placeable_book(spark, root))


def stock_volatility_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Per stock: how closely a bucket's volatility and its label go together, as their
    correlation over matched buckets, and the stock's rank by it.

    The correlation is null if either side has a single value; such stocks have no rank.
    """
    rv = volatility.bucket_volatility(placeable_book(spark, root))
    pairs = labels(spark, root).join(rv, ["stock_id", "time_id"])
    varies = (F.min("rv") < F.max("rv")) & (F.min("target") < F.max("target"))
    by_stock = pairs.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.when(varies, F.corr("rv", "target")).alias("correlation"),
    )
    # One row per stock, so ranking them all in one place stays small.
    ranks = F.rank().over(Window.orderBy(F.round("correlation", 9).desc_nulls_last()))
    return by_stock.select(
        "*", F.when(F.col("correlation").isNotNull(), ranks).cast("bigint").alias("persistence_rank")
    )


def market_relative_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Each training bucket's volatility next to the mean over all stocks in its time_id."""
    rv = volatility.bucket_volatility(placeable_book(spark, root)).select(
        "stock_id", "time_id", F.col("rv").alias("realized_volatility")
    )
    market = Window.partitionBy("time_id")  # one row per stock
    return rv.select(
        "*",
        F.count(F.lit(1)).over(market).alias("n_stocks"),
        F.avg("realized_volatility").over(market).alias("market_volatility"),
    ).withColumn("relative_volatility", F.try_divide("realized_volatility", "market_volatility"))
