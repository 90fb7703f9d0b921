"""Shared loading steps of the jobs: raw tables in, cleaned tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.operators.cleaning import clean, placeable_rows
from tickvol.sources.tables import read_table


def placeable_book(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    """Placeable snapshots of ``book_<split>``, repeats included, for jobs that remove
    repeats over fewer columns."""
    return placeable_rows(read_table(spark, root, f"book_{split}"))


def clean_book(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    """Placeable, replay-free snapshots of ``book_<split>``."""
    return clean(read_table(spark, root, f"book_{split}"))


def clean_trades(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    """Placeable, replay-free prints of ``trade_<split>``."""
    return clean(read_table(spark, root, f"trade_{split}"))


def labels(spark: SparkSession, root: str) -> DataFrame:
    """Volatility labels, one row per labelled bucket (exact repeats removed)."""
    return read_table(spark, root, "train_targets").distinct()


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests, one row per request (exact repeats removed)."""
    return read_table(spark, root, "test_requests").distinct()
