"""Trade prints against the order book: liquidity and the quote in force at each print.

``quotes_in_force`` is an as-of join written as a union and one window: snapshots and
prints of a bucket are merged in ``(seconds_in_bucket, kind, seq)`` order, snapshots
first on a shared second, and each print takes the last snapshot before it. Nothing is
paired beyond that one snapshot, and the window is partitioned by chunks of a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvol.functions.prices import log_ratio, safe_div, safe_ln
from tickvol.operators.intervals import interval_moves
from tickvol.operators.returns import event_position
from tickvol.operators.volatility import CHUNK_SECONDS, chunk_id, chunk_order

KEYS = ["stock_id", "time_id"]

_QUOTE = T.StructType(
    [
        T.StructField("quote_seq", T.LongType()),
        T.StructField("bid_price1", T.DoubleType()),
        T.StructField("ask_price1", T.DoubleType()),
    ]
)


def quotes_in_force(
    trades: DataFrame,
    book: DataFrame,
    trade_history: DataFrame | None = None,
    book_history: DataFrame | None = None,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Each cleaned print with the latest cleaned snapshot of its bucket at or before its
    second (the highest ``seq`` among snapshots on that second): the snapshot's ``seq``,
    level-1 quotes, mid price, relative spread and the print's log distance from the mid.
    Prints before the bucket's first snapshot keep null quote columns.

    The merge window runs per chunk of ``chunk_seconds`` seconds of a bucket. The quote a
    chunk inherits comes from a chunk table built from ``book_history`` and
    ``trade_history`` (placeable rows, repeats allowed; default ``book`` and ``trades``):
    each chunk's last snapshot, carried forward over chunks without snapshots.
    """
    bh = book_history if book_history is not None else book
    th = trade_history if trade_history is not None else trades
    last_quote = (
        bh.select(*KEYS, chunk_id(chunk_seconds).alias("_chunk"), "seconds_in_bucket", "seq",
                  "bid_price1", "ask_price1")
        .groupBy(*KEYS, "_chunk")
        .agg(*[F.max_by(c, event_position()).alias(c) for c in ("seq", "bid_price1", "ask_price1")])
        .select(*KEYS, "_chunk",
                F.struct(F.col("seq").alias("quote_seq"), "bid_price1", "ask_price1").alias("_last_q"))
    )
    trade_chunks = th.select(*KEYS, chunk_id(chunk_seconds).alias("_chunk")).distinct()
    earlier = chunk_order().rowsBetween(Window.unboundedPreceding, -1)
    inherited = last_quote.join(trade_chunks, [*KEYS, "_chunk"], "full").select(
        *KEYS, "_chunk", F.last("_last_q", ignorenulls=True).over(earlier).alias("_prev_q")
    )

    quotes = book.select(
        *KEYS,
        "seconds_in_bucket",
        F.lit(0).alias("_kind"),
        "seq",
        F.struct(
            F.col("seq").alias("quote_seq"), "bid_price1", "ask_price1"
        ).alias("_q"),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("bigint").alias("size"),
    )
    prints = trades.select(
        *KEYS,
        "seconds_in_bucket",
        F.lit(1).alias("_kind"),
        "seq",
        F.lit(None).cast(_QUOTE).alias("_q"),
        "price",
        "size",
    )
    order = (
        Window.partitionBy(*KEYS, "_chunk")
        .orderBy("seconds_in_bucket", "_kind", "seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = (
        quotes.unionByName(prints)
        .withColumn("_chunk", chunk_id(chunk_seconds))
        .withColumn("_in_chunk", F.last("_q", ignorenulls=True).over(order))
    )
    p = merged.where(F.col("_kind") == 1).join(inherited, [*KEYS, "_chunk"], "left")
    p = p.withColumn("_in_force", F.coalesce("_in_chunk", "_prev_q"))
    bid, ask = F.col("_in_force.bid_price1"), F.col("_in_force.ask_price1")
    mid = (bid + ask) / F.lit(2.0)
    return p.select(
        "seq",
        *KEYS,
        "seconds_in_bucket",
        "price",
        "size",
        F.col("_in_force.quote_seq").alias("quote_seq"),
        bid.alias("bid_price1"),
        ask.alias("ask_price1"),
        mid.alias("mid_price"),
        (safe_div(ask, bid) - F.lit(1.0)).alias("relative_spread"),
        log_ratio(F.col("price"), mid).alias("log_price_vs_mid"),
    )


def bucket_turnover(trades: DataFrame, book: DataFrame) -> DataFrame:
    """Per bucket with snapshots: mean quoted level-1 depth, prints, traded size and
    orders, and turnover = traded size over mean level-1 depth (0 without prints)."""
    depth = book.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.avg(F.col("bid_size1") + F.col("ask_size1")).alias("mean_level1_depth"),
    )
    flow = trades.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_prints"),
        F.sum("size").cast("bigint").alias("traded_size"),
        F.sum("order_count").cast("bigint").alias("order_count"),
    )
    j = depth.join(flow, KEYS, "left")
    return j.select(
        *KEYS,
        "n_snapshots",
        "mean_level1_depth",
        F.coalesce("n_prints", F.lit(0)).cast("bigint").alias("n_prints"),
        F.coalesce("traded_size", F.lit(0)).cast("bigint").alias("traded_size"),
        "order_count",
        safe_div(F.coalesce("traded_size", F.lit(0)), F.col("mean_level1_depth")).alias("turnover"),
    )


def trade_direction(trades: DataFrame, book: DataFrame) -> DataFrame:
    """Each cleaned print with ``side``, 1 if the buyer started it and -1 if the seller did, and
    the ``rule`` that tells.

    ``quote``: the price lies above or below the mid of the bucket's latest snapshot with both
    level-1 prices, from a second before the print's. ``tick``: it lies at the mid, or there is
    none, and the latest earlier print at another price was lower or higher. ``none``: neither
    tells, and ``side`` is 0. Prices are compared to 9 decimals. ``book`` may hold repeats; a
    second's snapshots are reduced to the last one before they meet the prints.
    """
    mid = (F.col("bid_price1") + F.col("ask_price1")) / 2
    mids = (
        book.select(*KEYS, "seconds_in_bucket", "seq", F.round(mid, 9).alias("mid"))
        .where("mid is not null")
        .groupBy(*KEYS, "seconds_in_bucket")
        .agg(F.max_by("mid", "seq").alias("mid"))
    )
    rows = trades.withColumn("_price", F.round("price", 9)).unionByName(mids, allowMissingColumns=True)
    # On one second, prints come before the snapshots, so they don't see them.
    order = Window.partitionBy(*KEYS).orderBy("seconds_in_bucket", F.col("_price").isNull(), "seq")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    price, before = F.col("_price"), F.last("_price", ignorenulls=True).over(earlier)

    def compared(other: Column) -> Column:
        return F.when(price > other, 1).when(price < other, -1)

    moves = rows.select("*", compared(before).alias("_move"), F.last("mid", ignorenulls=True).over(so_far).alias("_mid"))
    tick = F.last("_move", ignorenulls=True).over(so_far)
    told = moves.select("*", compared(F.col("_mid")).alias("_quote"), tick.alias("_tick")).where("_price is not null")
    rule = F.when(F.col("_quote").isNotNull(), "quote").when(F.col("_tick").isNotNull(), "tick").otherwise("none")
    return told.select(
        "seq", *KEYS, "seconds_in_bucket", "price", "size",
        F.coalesce("_quote", "_tick", F.lit(0)).alias("side"), rule.alias("rule"),
    )


def price_impact(trades: DataFrame, book: DataFrame, seconds: int = 60) -> DataFrame:
    """``(stock_id, n_intervals, impact, r2)``: how the mid price moves with the pressure of
    prints, over intervals of so many seconds.

    An interval's flow sums the side of each print times the root of its size; ``impact`` is the
    slope of the line fitted to the moves by flow, and ``r2`` their squared correlation. Both
    are null where a side doesn't vary. Intervals without a move are left out.
    """
    bid, ask = F.col("bid_price1"), F.col("ask_price1")
    mid = F.when((bid > 0) & (ask > 0), safe_ln((bid + ask) / 2))
    moves = interval_moves(book.select(*KEYS, "seconds_in_bucket", "seq", mid.alias("value")), seconds)
    signed = F.when(F.col("size") > 0, F.col("side") * F.sqrt("size"))
    flows = trade_direction(trades, book).groupBy(*KEYS, chunk_id(seconds).alias("interval")).agg(F.sum(signed).alias("flow"))
    both = moves.join(flows, [*KEYS, "interval"], "left").na.fill(0.0, ["flow"])
    varied = F.min("flow") < F.max("flow")
    return both.groupBy("stock_id").agg(
        F.count("*").alias("n_intervals"),
        F.when(varied, F.covar_pop("move", "flow") / F.var_pop("flow")).alias("impact"),
        F.when(varied & (F.min("move") < F.max("move")), F.pow(F.corr("move", "flow"), 2)).alias("r2"),
    )
