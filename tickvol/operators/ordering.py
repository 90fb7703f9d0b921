"""Positions in a global key order, and the ordered holdout split.

A global ``row_number`` would move every row to one task. Instead the rows are range
partitioned on the order columns (a giant key range is split across partitions), sorted
within partitions, and numbered by partition offset plus position inside the partition.
The offsets table has one row per partition, so its size is bounded by the partition
count, not by the data, and it is safe to broadcast.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvol.session import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def ordered_positions(
    spark: SparkSession, df: DataFrame, order: list[str], partitions: int | None = None
) -> DataFrame:
    """``df`` plus ``_pos``, the 1-based position of each row in ``order``.

    Rows must be unique in ``order`` for the positions to be reproducible. Without ``partitions``,
    Spark puts small neighbouring ranges together, so that few rows don't take hundreds of tasks.
    """
    ranged = (
        df.repartitionByRange(*([partitions] if partitions else []), *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    # Freeze partitions and ids so both passes below see the same rows in the same place.
    ranged = checkpointed(spark, ranged).withColumn("_part", F.shiftright("_id", _ROW_BITS))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_k"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_k").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("_pos", F.col("_offset") + local + 1)
        .drop("_id", "_part", "_offset")
    )


def ordered_holdout(
    spark: SparkSession,
    rows: DataFrame,
    share: float = 0.2,
    order: tuple[str, ...] = ("stock_id", "time_id"),
) -> DataFrame:
    """``rows`` plus ``part``: the last ``ceil(share * n)`` rows in ``order`` are
    'holdout', the others 'train'. No randomness: reruns give the same split."""
    positioned = ordered_positions(spark, rows, list(order))
    n = positioned.count()
    n_holdout = math.ceil(Fraction(str(share)) * n)
    cut = n - n_holdout
    return positioned.withColumn(
        "part", F.when(F.col("_pos") > F.lit(cut), F.lit("holdout")).otherwise(F.lit("train"))
    ).drop("_pos")
