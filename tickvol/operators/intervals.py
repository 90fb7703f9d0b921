"""Prices on a clock that all buckets share: moves over even intervals, and how the moves of
different stocks go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.functions.prices import wap_pooled
from tickvol.operators.returns import KEYS, event_position, log_price
from tickvol.operators.volatility import SECONDS, chunk_id


def interval_moves(rows: DataFrame, seconds: int) -> DataFrame:
    """``(stock_id, time_id, interval, move)``: the change of ``value`` from the end of one interval
    of ``seconds`` to the end of the next, numbered from 1.

    ``rows`` have a bucket's keys, ``seconds_in_bucket``, ``seq`` and ``value``; an interval ends with
    the latest value at or before its last second. Moves without a value to start from are
    left out. Null values and repeated rows do no harm. A bucket's rows are first reduced to one
    per interval.
    """
    if seconds < 1 or SECONDS % seconds:
        raise ValueError(f"seconds must divide {SECONDS}")
    ends = rows.where("value is not null").groupBy(*KEYS, chunk_id(seconds).alias("_chunk")).agg(
        F.max_by("value", event_position()).alias("value")
    )
    known = [
        F.max_by("value", F.when(F.col("_chunk") <= i, F.col("_chunk"))).alias(f"v{i}")
        for i in range(SECONDS // seconds)
    ]
    moves = F.array(*[
        F.struct(F.lit(i).alias("interval"), (F.col(f"v{i}") - F.col(f"v{i - 1}")).alias("move"))
        for i in range(1, len(known))
    ]) if len(known) > 1 else F.array().cast("array<struct<interval:int,move:double>>")
    each = ends.groupBy(*KEYS).agg(*known).select(*KEYS, F.explode(moves).alias("m"))
    return each.select(*KEYS, "m.*").where("move is not null")


def stock_correlations(book: DataFrame, seconds: int = 60) -> DataFrame:
    """``(stock_a, stock_b, n_returns, covariation, correlation)`` of every pair of stocks with
    returns at a common time, over intervals of so many seconds. The means of the returns are
    taken to be 0, as in realized volatility.

    The result has a row for each pair, and its sums are built up before they are shuffled: what
    grows with the data is only the table of returns, one row per interval of a bucket.
    """
    price = log_price(wap_pooled())
    moves = interval_moves(book.select(*KEYS, "seconds_in_bucket", "seq", price.alias("value")), seconds)
    a, b = (
        moves.select(F.col("stock_id").alias(f"stock_{x}"), "time_id", "interval", F.col("move").alias(x))
        for x in "ab"
    )
    pairs = a.join(b, ["time_id", "interval"]).where("stock_a < stock_b").groupBy("stock_a", "stock_b").agg(
        F.count("*").alias("n_returns"), *[F.sum(x).alias(n) for n, x in
            (("covariation", F.col("a") * F.col("b")), ("aa", F.col("a") * F.col("a")), ("bb", F.col("b") * F.col("b")))]
    )
    ratio = F.try_divide("covariation", F.sqrt("aa") * F.sqrt("bb"))
    limited = F.when(ratio.isNotNull(), F.greatest(F.least(ratio, F.lit(1.0)), F.lit(-1.0)))
    return pairs.select("stock_a", "stock_b", "n_returns", "covariation", limited.alias("correlation"))
