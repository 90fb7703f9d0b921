"""Data-quality and shape reports over the raw and cleaned market tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.operators import profiles, stats, trades, volatility
from tickvol.operators.cleaning import distinct_rows, is_placeable, placeable_rows
from tickvol.plans.common import clean_book, clean_trades, labels, placeable_book, requests
from tickvol.plans.features import stock_features
from tickvol.sources.schemas import FEATURE_COLUMNS, SCHEMAS
from tickvol.sources.tables import read_table

KEYS = ["stock_id", "time_id"]


def crossed_book_report(spark: SparkSession, root: str) -> DataFrame:
    """Flags are taken per placeable row and replays removed over the narrow flag rows
    (rows with equal ``seq`` are copies, so they carry equal flags)."""
    raw = read_table(spark, root, "book_train").where(is_placeable())
    return profiles.crossed_book_counts(profiles.quote_flags(raw).distinct())


def duplicate_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    return profiles.duplicate_report(read_table(spark, root, "book_train"))


def positions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Distinct ``(stock_id, time_id, seconds_in_bucket, seq)`` of placeable rows.

    Rows with equal ``seq`` are copies in these tables, so this narrow distinct counts each
    distinct row once while shuffling four columns instead of whole rows; it serves the
    reports that only count rows and seconds.
    """
    raw = read_table(spark, root, name).where(is_placeable())
    return raw.select(*KEYS, "seconds_in_bucket", "seq").distinct()


def tied_second_report(spark: SparkSession, root: str) -> DataFrame:
    return profiles.tied_second_report(positions(spark, root, "book_train"))


def bucket_row_counts(spark: SparkSession, root: str) -> DataFrame:
    splits = ("train", "test")
    return profiles.bucket_row_counts(
        {s: positions(spark, root, f"book_{s}") for s in splits},
        {s: positions(spark, root, f"trade_{s}") for s in splits},
    )


def missingness_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.missingness_profile(read_table(spark, root, "book_train"))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    parts = [profiles.column_profile(read_table(spark, root, name), name) for name in SCHEMAS]
    return reduce(DataFrame.unionByName, parts)


def feature_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.feature_profile(stock_features(spark, root), list(FEATURE_COLUMNS))


def label_coverage_by_stock(spark: SparkSession, root: str) -> DataFrame:
    buckets = profiles.book_buckets(read_table(spark, root, "book_train"))
    return profiles.label_coverage(labels(spark, root), buckets)


def unmatched_labels(spark: SparkSession, root: str) -> DataFrame:
    buckets = profiles.book_buckets(read_table(spark, root, "book_train"))
    return labels(spark, root).join(buckets, KEYS, "left_anti").select(*KEYS, "target")


def requests_without_book(spark: SparkSession, root: str) -> DataFrame:
    buckets = profiles.book_buckets(read_table(spark, root, "book_test"))
    return requests(spark, root).join(buckets, KEYS, "left_anti").select("row_id", *KEYS)


def _book_stocks(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name).where(is_placeable()).select("stock_id").distinct()


def distinct_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Stocks with labels or requests, and whether each has train or test book rows."""
    t = read_table(spark, root, "train_targets").select("stock_id").distinct()
    r = read_table(spark, root, "test_requests").select("stock_id").distinct()
    flags = (
        t.withColumn("in_targets", F.lit(True))
        .join(r.withColumn("in_requests", F.lit(True)), "stock_id", "full")
        .join(_book_stocks(spark, root, "book_train").withColumn("has_train_book", F.lit(True)), "stock_id", "left")
        .join(_book_stocks(spark, root, "book_test").withColumn("has_test_book", F.lit(True)), "stock_id", "left")
    )
    return flags.select(
        "stock_id",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_targets", "in_requests", "has_train_book", "has_test_book")],
    )


def _distinct_prices(spark: SparkSession, root: str) -> DataFrame:
    """The four prices of each distinct snapshot; the sizes stay out of the shuffle, since
    rows with equal ``seq`` are copies."""
    prices = [f"{side}_price{level}" for side in ("bid", "ask") for level in (1, 2)]
    book = placeable_book(spark, root)
    return distinct_rows(book.select(*KEYS, "seconds_in_bucket", "seq", *prices))


def book_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.book_price_stats(_distinct_prices(spark, root))


def book_price_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.book_price_stats(_distinct_prices(spark, root), approx=True)


def trade_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.trade_stats(clean_trades(spark, root))


def trade_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.trade_stats(clean_trades(spark, root), approx=True)


def target_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.target_stats(labels(spark, root))


def target_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.target_stats(labels(spark, root), approx=True)


def stock_volatility_summary(spark: SparkSession, root: str) -> DataFrame:
    return stats.volatility_summary(volatility.bucket_volatility(placeable_book(spark, root)))


def stock_volatility_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.volatility_quantiles_approx(volatility.bucket_volatility(placeable_book(spark, root)))


def bucket_features_with_trades(spark: SparkSession, root: str) -> DataFrame:
    """Each training bucket's nine book features next to its fourteen trade statistics."""
    trades = stats.trade_stats(clean_trades(spark, root))
    return stock_features(spark, root).join(trades, KEYS, "left").select(
        *KEYS, *FEATURE_COLUMNS, *stats.TRADE_STAT_COLUMNS
    )


def trade_quote_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Each training print with the level-1 quote in force when it traded."""
    return trades.quotes_in_force(
        clean_trades(spark, root),
        clean_book(spark, root),
        placeable_rows(read_table(spark, root, "trade_train")),
        placeable_book(spark, root),
    )


def trade_direction(spark: SparkSession, root: str) -> DataFrame:
    """Each training print with the side that started it, the basis of order-flow features."""
    return trades.trade_direction(clean_trades(spark, root), placeable_book(spark, root))


def price_impact_by_stock(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """Per stock: how far buying and selling pressure moves the quotes."""
    return trades.price_impact(clean_trades(spark, root), placeable_book(spark, root), seconds)


def bucket_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per training bucket: traded size against quoted level-1 depth."""
    return trades.bucket_turnover(clean_trades(spark, root), clean_book(spark, root))
