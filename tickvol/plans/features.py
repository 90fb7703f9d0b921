"""Bucket feature tables and the model's training and scoring sets.

``stock_features`` is the model input per bucket; ``training_set`` joins it to the labels
and ``scoring_set`` to the requests, filling missing values with -999 so both sides of the
model see the same encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.operators.volatility import bucket_features
from tickvol.plans.common import labels, placeable_book, requests
from tickvol.sources.schemas import FEATURE_COLUMNS

KEYS = ["stock_id", "time_id"]
MISSING = -999.0


def stock_features(spark: SparkSession, root: str) -> DataFrame:
    """Nine features per training bucket; quote changes run along each stock's history."""
    return bucket_features(placeable_book(spark, root, "train"))


def stock_features_test(spark: SparkSession, root: str) -> DataFrame:
    """Nine features per bucket of the test book alone."""
    return bucket_features(placeable_book(spark, root, "test"))


def stock_features_bucket_scope(spark: SparkSession, root: str) -> DataFrame:
    """Nine features per training bucket with quote changes confined to the bucket."""
    return bucket_features(placeable_book(spark, root, "train"), scope="bucket")


def late_window_features(spark: SparkSession, root: str, window: int = 300) -> DataFrame:
    """The nine features over the last ``window`` seconds of each training bucket that has
    snapshots there. ``window`` is a whole number of minutes."""
    return bucket_features(placeable_book(spark, root), from_second=600 - window)


def join_labels(label_rows: DataFrame, features: DataFrame) -> DataFrame:
    """Labels left-joined to features; unmatched labels keep null features."""
    return label_rows.select(*KEYS, "target").join(features, KEYS, "left").select(
        *KEYS, "target", *FEATURE_COLUMNS
    )


def fill_missing(df: DataFrame) -> DataFrame:
    """Null features become -999."""
    return df.na.fill(MISSING, subset=list(FEATURE_COLUMNS))


def join_requests(request_rows: DataFrame, features: DataFrame) -> DataFrame:
    """Requests left-joined to features, missing values -999."""
    joined = request_rows.select("row_id", *KEYS).join(features, KEYS, "left")
    return fill_missing(joined.select("row_id", *KEYS, *FEATURE_COLUMNS))


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct labelled bucket with its nine features (null when it has no book)."""
    return join_labels(labels(spark, root), stock_features(spark, root))


def scoring_set(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct request with its bucket's nine test features, missing values -999."""
    return join_requests(requests(spark, root), stock_features_test(spark, root))


def design_rows(training: DataFrame) -> DataFrame:
    """``(stock_id, time_id, label, features)`` with the features as an array in model order."""
    filled = fill_missing(training)
    return filled.select(
        *KEYS,
        F.col("target").alias("label"),
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
    )


def model_input_rows(spark: SparkSession, root: str) -> DataFrame:
    """Design matrix rows of the training set."""
    return design_rows(training_set(spark, root))


def split_features(spark: SparkSession, root: str, block_size: int = 4096) -> DataFrame:
    """Features of both splits in one table with a ``split`` column."""
    parts = []
    for split in ("train", "test"):
        f = bucket_features(placeable_book(spark, root, split), block_size=block_size)
        parts.append(f.select(F.lit(split).alias("split"), *f.columns))
    return parts[0].unionByName(parts[1])


def feature_table_reuse(
    spark: SparkSession,
    root: str,
    base: str | None = None,
    refresh: bool = False,
    block_size: int = 4096,
) -> DataFrame:
    """The stored feature table of both splits, rebuilt only when inputs or parameters
    changed or a refresh is asked for."""
    import hashlib

    from tickvol.session import shared_dir
    from tickvol.sources.reuse import reuse_or_build
    from tickvol.sources.tables import table_path

    inputs = [table_path(root, "book_train"), table_path(root, "book_test")]
    params = {"block_size": block_size, "scope": "stock", "features": list(FEATURE_COLUMNS)}
    table, _ = reuse_or_build(
        spark,
        base or shared_dir(spark, "tables", "features", hashlib.sha1(root.encode()).hexdigest()[:16]),
        inputs,
        params,
        lambda: split_features(spark, root, block_size),
        refresh=refresh,
        partition_by=["split"],
    )
    return table


def feature_drift(split_table: DataFrame) -> DataFrame:
    """Per feature: present values, mean, sample deviation and range in each split, and
    the test mean's shift from the training mean in training deviations."""
    long = split_table.unpivot(
        ["split", *KEYS], list(FEATURE_COLUMNS), "feature", "value"
    )
    out = []
    for split in ("train", "test"):
        v = F.when(F.col("split") == split, F.col("value"))
        out += [
            F.count(v).alias(f"n_{split}"),
            F.avg(v).alias(f"mean_{split}"),
            F.stddev_samp(v).alias(f"std_{split}"),
            F.min(v).alias(f"min_{split}"),
            F.max(v).alias(f"max_{split}"),
        ]
    stats = long.groupBy("feature").agg(*out)
    shift = F.try_divide(F.col("mean_test") - F.col("mean_train"), F.col("std_train"))
    return stats.select(
        "feature",
        "n_train",
        "n_test",
        "mean_train",
        "mean_test",
        "std_train",
        "std_test",
        "min_train",
        "max_train",
        "min_test",
        "max_test",
        F.when(F.col("std_train") > 0, shift).alias("standardized_shift"),
    )


def feature_drift_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Train versus test distribution of each of the nine features, checked before scoring."""
    return feature_drift(split_features(spark, root))
