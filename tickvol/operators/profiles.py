"""Data checks and shape reports: repeats, ties, crossed quotes, gaps and coverage.

Every report is a grouped aggregate with a map-side partial step; reports over raw rows
first collapse identical rows so copies never travel the shuffle one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.operators.cleaning import is_placeable

KEYS = ["stock_id", "time_id"]


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def quote_flags(book: DataFrame) -> DataFrame:
    """Per snapshot: ``(stock_id, time_id, seq, crossed, inverted, zero_size)``. A
    comparison with a null side is false."""
    sizes = ["bid_size1", "ask_size1", "bid_size2", "ask_size2"]
    crossed = F.col("bid_price1") >= F.col("ask_price1")
    inverted = (F.col("bid_price2") > F.col("bid_price1")) | (F.col("ask_price2") < F.col("ask_price1"))
    zero = reduce(lambda a, b: a | b, [F.col(c) == 0 for c in sizes])
    return book.select(
        *KEYS,
        "seq",
        F.coalesce(crossed, F.lit(False)).alias("crossed"),
        F.coalesce(inverted, F.lit(False)).alias("inverted"),
        F.coalesce(zero, F.lit(False)).alias("zero_size"),
    )


def crossed_book_counts(flags: DataFrame) -> DataFrame:
    """Per bucket of distinct ``quote_flags`` rows: snapshots, crossed quotes, inverted
    levels and zero sizes."""
    return flags.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        _count_if(F.col("crossed")).alias("n_crossed"),
        _count_if(F.col("inverted")).alias("n_level_inverted"),
        _count_if(F.col("zero_size")).alias("n_zero_size"),
    )


def crossed_book_report(book: DataFrame) -> DataFrame:
    """Per bucket of a cleaned book: crossed quotes, inverted levels and zero sizes."""
    return crossed_book_counts(quote_flags(book))


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Per bucket of raw rows: ``n_rows``, ``n_distinct`` and ``n_repeats``."""
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(*KEYS)
        .agg(
            F.sum("_copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
        )
        .withColumn("n_repeats", F.col("n_rows") - F.col("n_distinct"))
    )


def tied_second_report(book: DataFrame) -> DataFrame:
    """Per bucket of a cleaned book (or its distinct keys, seconds and seq): snapshots,
    distinct seconds and ties on a second."""
    per_second = book.groupBy(*KEYS, "seconds_in_bucket").agg(F.count(F.lit(1)).alias("_k"))
    return (
        per_second.groupBy(*KEYS)
        .agg(
            F.sum("_k").cast("bigint").alias("n_snapshots"),
            F.count(F.lit(1)).alias("n_seconds"),
            F.max("_k").cast("bigint").alias("max_per_second"),
        )
        .select(
            *KEYS,
            "n_snapshots",
            "n_seconds",
            (F.col("n_snapshots") - F.col("n_seconds")).alias("n_tied"),
            "max_per_second",
        )
    )


def bucket_row_counts(books: dict[str, DataFrame], trades: dict[str, DataFrame]) -> DataFrame:
    """Per split and bucket: snapshot and print counts and the first and last second.

    ``books`` and ``trades`` map a split name to a cleaned table (or its distinct keys,
    seconds and seq). Both kinds of row are unioned into one narrow stream and counted in a
    single grouped aggregate.
    """
    parts = []
    for split, df in books.items():
        parts.append(df.select(F.lit(split).alias("split"), *KEYS, "seconds_in_bucket", F.lit(True).alias("_book")))
    for split, df in trades.items():
        parts.append(df.select(F.lit(split).alias("split"), *KEYS, "seconds_in_bucket", F.lit(False).alias("_book")))
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("split", *KEYS).agg(
        _count_if(F.col("_book")).alias("n_snapshots"),
        _count_if(~F.col("_book")).alias("n_trades"),
        F.min("seconds_in_bucket").alias("first_second"),
        F.max("seconds_in_bucket").alias("last_second"),
    )


def unpivot_counts(wide: DataFrame, ids: list[str], names: list[str], value: str, prefix: str, label: str) -> DataFrame:
    """Turn columns ``<prefix><name>`` into rows ``(*ids, label, value)``."""
    return wide.unpivot(
        ids, [F.col(f"{prefix}{n}").alias(n) for n in names], label, value
    )


MISSINGNESS_COLUMNS = [
    "seconds_in_bucket",
    "bid_price1",
    "ask_price1",
    "bid_price2",
    "ask_price2",
    "bid_size1",
    "ask_size1",
    "bid_size2",
    "ask_size2",
    "seq",
]


def missingness_profile(raw: DataFrame, columns: list[str] = MISSINGNESS_COLUMNS) -> DataFrame:
    """Per bucket and column of raw rows: ``n_rows`` and ``n_missing``."""
    wide = raw.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[_count_if(F.col(c).isNull()).alias(f"_m_{c}") for c in columns],
    )
    return unpivot_counts(wide, [*KEYS, "n_rows"], columns, "n_missing", "_m_", "column_name").select(
        *KEYS, "column_name", "n_rows", "n_missing"
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, position, dtype, n_rows, n_present)`` of one table."""
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(c)).alias(f"_p_{i}") for i, c in enumerate(df.columns)],
    )
    rows = [
        F.struct(
            F.lit(c.lower()).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(t).alias("dtype"),
            F.col(f"_p_{i}").alias("n_present"),
        )
        for i, (c, t) in enumerate(df.dtypes)
    ]
    return counts.select(
        F.lit(table_name).alias("table_name"), "n_rows", F.explode(F.array(*rows)).alias("_c")
    ).select(
        "table_name",
        "_c.column_name",
        "_c.position",
        "_c.dtype",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("_c.n_present").cast("bigint").alias("n_present"),
    )


def feature_profile(features: DataFrame, columns: list[str]) -> DataFrame:
    """Per feature column: rows, nulls, zeros and the range and mean of present values."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    stats = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [
            _count_if(v.isNull()).alias(f"_null_{i}"),
            _count_if(v == 0).alias(f"_zero_{i}"),
            F.min(v).cast("double").alias(f"_min_{i}"),
            F.max(v).cast("double").alias(f"_max_{i}"),
            F.avg(v).alias(f"_mean_{i}"),
        ]
        stats.append(
            F.struct(
                F.lit(c.lower()).alias("feature"),
                F.col(f"_null_{i}").alias("n_null"),
                F.col(f"_zero_{i}").alias("n_zero"),
                F.col(f"_min_{i}").alias("min_value"),
                F.col(f"_max_{i}").alias("max_value"),
                F.col(f"_mean_{i}").alias("mean_value"),
            )
        )
    wide = features.agg(*aggs)
    return wide.select(F.col("n_rows").cast("bigint").alias("n_rows"), F.explode(F.array(*stats)).alias("_s")).select(
        "_s.feature", "n_rows", "_s.n_null", "_s.n_zero", "_s.min_value", "_s.max_value", "_s.mean_value"
    )


def book_buckets(raw_book: DataFrame) -> DataFrame:
    """Distinct ``(stock_id, time_id)`` having at least one placeable snapshot."""
    return raw_book.where(is_placeable()).select(*KEYS).distinct()


def label_coverage(labels: DataFrame, buckets: DataFrame) -> DataFrame:
    """Per stock: labels, book buckets and how many of each lack the other."""
    both = labels.select(*KEYS, F.lit(True).alias("_l")).join(
        buckets.select(*KEYS, F.lit(True).alias("_b")), KEYS, "full"
    )
    has_l = F.col("_l").isNotNull()
    has_b = F.col("_b").isNotNull()
    return both.groupBy("stock_id").agg(
        _count_if(has_l).alias("n_labels"),
        _count_if(has_b).alias("n_book_buckets"),
        _count_if(has_l & ~has_b).alias("n_labels_without_book"),
        _count_if(has_b & ~has_l).alias("n_book_without_label"),
    )
