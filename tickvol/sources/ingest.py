"""Ingestion: raw tables in, validated and replay-free keyed tables out.

Both book splits land in one snapshot table partitioned by ``split`` and ``stock_id``, so
later jobs prune to the split and stocks they need. Rows that cannot be placed in a bucket
go to a quarantine table with their reason. Every output is a ``VersionedTable``: a rerun,
or a rerun after a stopped run, publishes exactly the same content and readers never see
a partial write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.functions.prices import row_id
from tickvol.operators.cleaning import clean, rejected_rows
from tickvol.session import shared_dir
from tickvol.sources.schemas import BOOK_COLUMNS, TRADE_COLUMNS
from tickvol.sources.storage import VersionedTable
from tickvol.sources.tables import CSV_TABLES, csv_lines, is_readable, read_table

SPLITS = ("train", "test")


def with_split(df: DataFrame, split: str) -> DataFrame:
    return df.select(F.lit(split).alias("split"), *df.columns)


def both_splits(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """``<kind>_train`` and ``<kind>_test`` as one table with a ``split`` column."""
    parts = [with_split(read_table(spark, root, f"{kind}_{s}"), s) for s in SPLITS]
    return reduce(DataFrame.unionByName, parts)


def valid_snapshots(raw: DataFrame) -> DataFrame:
    """Placeable distinct rows of a split-tagged book, in the stored column order."""
    return clean(raw).select("split", *BOOK_COLUMNS)


def snapshot_rejects(raw: DataFrame) -> DataFrame:
    """Distinct unplaceable rows of a split-tagged book with their reason."""
    return rejected_rows(raw).select("split", "reason", *BOOK_COLUMNS)


def table_dir(spark: SparkSession, name: str) -> str:
    return shared_dir(spark, "tables", name)


def publish(
    spark: SparkSession,
    df: DataFrame,
    base: str,
    metadata: dict,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    cluster_by: list[str] | None = None,
) -> DataFrame:
    """Commit ``df`` as the next version of the table at ``base`` and read it back."""
    table = VersionedTable(spark, base)
    table.commit(df, metadata, partition_by, sort_within, cluster_by)
    return table.read().select(*[F.col(f.name).cast(f.dataType) for f in df.schema])


_BOOK_ORDER = ["split", "stock_id", "time_id", "seconds_in_bucket", "seq"]


def ingest_book(
    spark: SparkSession, root: str, base: str | None = None, rejects_base: str | None = None
) -> DataFrame:
    """Validated, replay-free snapshots of both splits, partitioned by split and stock.

    Also publishes the quarantine of unplaceable rows to ``rejects_base``.
    """
    raw = both_splits(spark, root, "book")
    meta = {"source": root, "job": "ingest_book"}
    publish(
        spark,
        snapshot_rejects(raw),
        rejects_base or table_dir(spark, "book_rejects"),
        meta,
        sort_within=["split", "seq"],
    )
    return publish(
        spark,
        valid_snapshots(raw),
        base or table_dir(spark, "book"),
        meta,
        partition_by=["split", "stock_id"],
        sort_within=_BOOK_ORDER,
        cluster_by=_BOOK_ORDER[:3],
    )


def book_rejects(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The quarantine of book rows that cannot be placed in a bucket, with the reason."""
    raw = both_splits(spark, root, "book")
    return publish(
        spark,
        snapshot_rejects(raw),
        base or table_dir(spark, "book_rejects"),
        {"source": root, "job": "book_rejects"},
        sort_within=["split", "seq"],
    )


def ingest_trades(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Validated, replay-free prints of both splits, partitioned by split and stock."""
    raw = both_splits(spark, root, "trade")
    return publish(
        spark,
        clean(raw).select("split", *TRADE_COLUMNS),
        base or table_dir(spark, "trades"),
        {"source": root, "job": "ingest_trades"},
        partition_by=["split", "stock_id"],
        sort_within=_BOOK_ORDER,
        cluster_by=_BOOK_ORDER[:3],
    )


def ingest_targets(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """One label per bucket: distinct rows with a present key and target."""
    raw = read_table(spark, root, "train_targets")
    rows = raw.where(
        F.col("stock_id").isNotNull() & F.col("time_id").isNotNull() & F.col("target").isNotNull()
    ).distinct()
    return publish(
        spark,
        rows.select("stock_id", "time_id", "target"),
        base or table_dir(spark, "targets"),
        {"source": root, "job": "ingest_targets"},
        sort_within=["stock_id", "time_id"],
    )


def labels_and_requests_csv(
    spark: SparkSession, root: str, rejects_base: str | None = None
) -> DataFrame:
    """Distinct labels (split 'train') and requests ('test') from the CSV files
    ``train_targets.csv`` and ``test_requests.csv`` under ``root``.

    Lines with a missing or unreadable field are published to ``rejects_base`` with their
    text instead.
    """
    lines = {name: csv_lines(spark, f"{root}/{name}.csv", name) for name in CSV_TABLES}
    unreadable = [
        rows.where(~is_readable(name)).select(F.lit(name).alias("table_name"), "line")
        for name, rows in lines.items()
    ]
    publish(
        spark,
        reduce(DataFrame.unionByName, unreadable),
        rejects_base or table_dir(spark, "csv_rejects"),
        {"source": root, "job": "labels_and_requests_csv"},
    )
    labels, requests = [rows.where(is_readable(name)) for name, rows in lines.items()]
    return (
        labels.select(
            F.lit("train").alias("split"), "stock_id", "time_id", "target",
            F.lit(None).cast("string").alias("row_id"),
        )
        .union(
            requests.select(
                F.lit("test"), "stock_id", "time_id", F.lit(None).cast("double"), "row_id"
            )
        )
        .distinct()
    )


def request_problem():
    """Why a request row is rejected, or null when it is valid."""
    present = (
        F.col("stock_id").isNotNull() & F.col("time_id").isNotNull() & F.col("row_id").isNotNull()
    )
    return F.when(~present, F.lit("null_field")).when(
        F.col("row_id") != row_id(), F.lit("row_id_mismatch")
    )


def ingest_requests(
    spark: SparkSession, root: str, base: str | None = None, rejects_base: str | None = None
) -> DataFrame:
    """One row per distinct request whose ``row_id`` matches its bucket; others are
    quarantined with the reason."""
    rows = read_table(spark, root, "test_requests").distinct().withColumn("reason", request_problem())
    meta = {"source": root, "job": "ingest_requests"}
    publish(
        spark,
        rows.where(F.col("reason").isNotNull()).select("reason", "stock_id", "time_id", "row_id"),
        rejects_base or table_dir(spark, "request_rejects"),
        meta,
    )
    return publish(
        spark,
        rows.where(F.col("reason").isNull()).select("row_id", "stock_id", "time_id"),
        base or table_dir(spark, "requests"),
        meta,
        sort_within=["stock_id", "time_id"],
    )
