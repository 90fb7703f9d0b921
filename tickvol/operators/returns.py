"""Ordering inside a bucket, log prices, and the two-level scan along a stock's history.

Within a bucket, snapshots are ordered by ``seconds_in_bucket`` and then ``seq``, which breaks
ties between snapshots on the same second. The windows over snapshots live with the jobs
that use them and are partitioned by bucket chunks (see ``operators.volatility``).

Quote changes cross bucket borders: a bucket's first change compares with the last known
value of the stock's earlier buckets. That value comes from a per-bucket (or per-chunk)
summary and ``previous_present``, a two-level scan over that summary table, so the hot
stock's history is split into blocks instead of being sorted in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickvol.functions.prices import safe_ln

KEYS = ["stock_id", "time_id"]
ORDER = ["seconds_in_bucket", "seq"]


def bucket_window() -> WindowSpec:
    return Window.partitionBy(*KEYS).orderBy(*ORDER)


def log_price(price: Column) -> Column:
    """``ln p``, null when the price is null or not positive. Project it before the
    windows so only the log price, not the raw quotes, crosses the shuffle."""
    return safe_ln(price)


def event_order() -> Column:
    """Sortable position of a snapshot inside its bucket."""
    return F.struct(*[F.col(c) for c in ORDER])


def event_position() -> Column:
    """``event_order`` as one number. Aggregates that keep the latest of many unsorted rows
    can then hash them; ordered by a struct, they would first sort every row."""
    second = F.col("seconds_in_bucket").cast("decimal(10,0)")
    return second * F.lit(Decimal(2**64)) + F.col("seq")


def previous_present(
    table: DataFrame,
    group: str,
    order: str,
    values: dict[str, str],
    block_size: int = 4096,
) -> DataFrame:
    """For each row, the last non-null value of each column among earlier rows of its group.

    ``table`` holds one row per ``(group, order)``; ``values`` maps an input column to the
    name of the output column. The scan runs in two levels so no window holds a whole
    group: rows are cut into blocks of ``block_size`` consecutive ``order`` values, a
    window inside each block finds the previous value there, and a window over the much
    smaller table of per-block last values carries values across blocks.
    """
    block = F.floor(F.col(order) / F.lit(block_size)).cast("long")
    t = table.withColumn("_block", block)
    in_block = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = t.select(
        "*",
        *[
            F.last(F.col(v), ignorenulls=True).over(in_block).alias(f"_local_{v}")
            for v in values
        ],
    )
    blocks = t.groupBy(group, "_block").agg(
        *[
            F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.col(order))).alias(f"_last_{v}")
            for v in values
        ]
    )
    earlier_blocks = Window.partitionBy(group).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = blocks.select(
        group,
        "_block",
        *[
            F.last(F.col(f"_last_{v}"), ignorenulls=True).over(earlier_blocks).alias(f"_carry_{v}")
            for v in values
        ],
    )
    joined = local.join(carry, [group, "_block"], "left")
    return joined.select(
        *table.columns,
        *[
            F.coalesce(F.col(f"_local_{v}"), F.col(f"_carry_{v}")).alias(out)
            for v, out in values.items()
        ],
    )
