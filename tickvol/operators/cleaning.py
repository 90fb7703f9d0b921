"""Validation and replay removal for raw snapshots and prints.

A row can be placed in a bucket when ``stock_id``, ``time_id`` and ``seconds_in_bucket``
are present and the second lies in 0..599. Feeds replay rows verbatim, so exact repeats are
removed with a distinct over the whole row. The distinct is a hash aggregate with a
map-side partial step: copies collapse before the shuffle, so even a very large group of
copies never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SECOND = 599


def is_placeable() -> Column:
    return (
        F.col("stock_id").isNotNull()
        & F.col("time_id").isNotNull()
        & F.col("seconds_in_bucket").isNotNull()
        & F.col("seconds_in_bucket").between(0, MAX_SECOND)
    )


def reject_reason() -> Column:
    """'null_key' or 'second_out_of_range' for rows that cannot be placed, else null."""
    return (
        F.when(
            F.col("stock_id").isNull()
            | F.col("time_id").isNull()
            | F.col("seconds_in_bucket").isNull(),
            F.lit("null_key"),
        )
        .when(~F.col("seconds_in_bucket").between(0, MAX_SECOND), F.lit("second_out_of_range"))
    )


def placeable_rows(df: DataFrame) -> DataFrame:
    """Rows that belong to a bucket; the filter reaches the Parquet scan."""
    return df.where(is_placeable())


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats once (nulls equal to nulls)."""
    return df.distinct()


def clean(df: DataFrame) -> DataFrame:
    """Placeable rows with exact repeats removed: the input of every bucket computation."""
    return distinct_rows(placeable_rows(df))


def rejected_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that cannot be placed, with a ``reason`` column first. The filter is
    plain comparisons, so it reaches the Parquet scan."""
    cols = df.columns
    return distinct_rows(df.where(
        F.col("stock_id").isNull()
        | F.col("time_id").isNull()
        | F.col("seconds_in_bucket").isNull()
        | (F.col("seconds_in_bucket") < 0)
        | (F.col("seconds_in_bucket") > MAX_SECOND)
    )).select(
        reject_reason().alias("reason"), *cols
    )
