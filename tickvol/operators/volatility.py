"""Realized volatility and the nine bucket features.

Realized volatility of a series is ``sqrt(sum(x^2))`` over its present values: not
demeaned, averaged or annualized, and 0 when nothing is present. The functions that need
only log prices take placeable rows and remove repeats themselves, once the rows are narrow
(``log_prices``); so do the features, where rows are sorted anyway; the trade figures take
cleaned rows, without repeats (see ``operators.cleaning.clean``).

Plan shape: the snapshots cross one hash exchange, on ``(stock_id, time_id, chunk)`` where a
chunk is a range of ``chunk_seconds`` seconds of the bucket; the chunk windows and one
aggregate per chunk follow without another exchange. The much smaller chunk table is then
exchanged on the bucket to add the returns across chunk borders. No window over snapshots
therefore holds more than one chunk, however large a bucket grows, and the nine features
share those two aggregates instead of nine separate passes and joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvol.functions import prices
from tickvol.operators.cleaning import MAX_SECOND, distinct_rows
from tickvol.session import checkpointed
from tickvol.operators.returns import KEYS, event_order, log_price, previous_present
from tickvol.sources.schemas import FEATURE_COLUMNS, QUOTE_CHANGE_COLUMNS


def rv(sum_of_squares: Column) -> Column:
    """Realized volatility from a sum of squares that skipped nulls (null when empty)."""
    return F.sqrt(F.coalesce(sum_of_squares, F.lit(0.0)))


def sum_sq(x: Column) -> Column:
    return F.sum(x * x)


CHUNK_SECONDS = 60
SECONDS = MAX_SECOND + 1  # in a bucket


def chunk_id(chunk_seconds: int) -> Column:
    return F.floor(F.col("seconds_in_bucket") / F.lit(chunk_seconds)).cast("int")


def chunk_window() -> Window:
    return Window.partitionBy(*KEYS, "_chunk").orderBy("seconds_in_bucket", "seq")


def chunk_order() -> Window:
    return Window.partitionBy(*KEYS).orderBy("_chunk")


def _chunk_return(lp: str) -> Column:
    c = F.col(lp)
    return c - F.lag(c).over(chunk_window())


def _edges(lp: str, order: Column | None = None) -> list[Column]:
    """First and last value of a log price in a chunk (null values included, since a
    return compares with the immediately previous snapshot), by ``event_order`` unless told."""
    order = event_order() if order is None else order
    return [
        F.min_by(F.col(lp), order).alias(f"first_{lp}"),
        F.max_by(F.col(lp), order).alias(f"last_{lp}"),
    ]


def _border_return(lp: str) -> Column:
    """Return of a chunk's first snapshot against the previous chunk's last one."""
    return F.col(f"first_{lp}") - F.lag(f"last_{lp}").over(chunk_order())


def log_prices(book: DataFrame, **price: Column) -> DataFrame:
    """Keys, position and the log of each named price, repeats removed. The distinct runs
    over these few columns, so whole rows never cross the shuffle; rows alike in all of them
    would only add returns of 0."""
    logs = [log_price(p).alias(name) for name, p in price.items()]
    return distinct_rows(book.select(*KEYS, "seconds_in_bucket", "seq", *logs))


def chunk_returns(
    lp: DataFrame, chunk_seconds: int = CHUNK_SECONDS, totals: dict[str, Column] | None = None
) -> DataFrame:
    """Per chunk of each bucket: ``s`` (sum of squared returns inside the chunk), ``n``
    (their count), ``prev_lp``, the log price of the previous chunk's last row, and ``rb``,
    the return of the chunk's first row against it. ``lp`` holds the keys,
    ``seconds_in_bucket``, ``seq`` and ``lp``, a log price. Summing ``s`` and ``rb**2`` over a
    bucket's chunks gives the bucket's sum of squared returns, exactly as one window over the
    whole bucket would. ``totals`` are further aggregates over each chunk's rows."""
    totals = totals or {}
    chunks = (
        lp.select("*", chunk_id(chunk_seconds).alias("_chunk"))
        .select("*", _chunk_return("lp").alias("r"))
        .groupBy(*KEYS, "_chunk")
        .agg(
            sum_sq(F.col("r")).alias("s"),
            F.count("r").alias("n"),
            *_edges("lp"),
            *[agg.alias(name) for name, agg in totals.items()],
        )
    )
    return chunks.select(
        *KEYS, "_chunk", "s", "n", *totals,
        F.lag("last_lp").over(chunk_order()).alias("prev_lp"),
        _border_return("lp").alias("rb"),
    )


def _rv_totals(border: DataFrame, where: Column | None = None) -> list[Column]:
    keep = (lambda c: F.when(where, c)) if where is not None else (lambda c: c)
    ss = F.coalesce(F.sum(keep(F.col("s"))), F.lit(0.0)) + F.coalesce(
        sum_sq(keep(F.col("rb"))), F.lit(0.0)
    )
    n = F.coalesce(F.sum(keep(F.col("n"))), F.lit(0)) + F.count(keep(F.col("rb")))
    return [ss, n]


def bucket_volatility(book: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``(stock_id, time_id, rv, n_returns)``: RV of the pooled-WAP log returns.

    Buckets where no snapshot has a return (one-row buckets, or all prices undefined)
    are absent. Rows are windowed per chunk of ``chunk_seconds`` seconds of a bucket, and
    the returns across chunk borders are added from the per-chunk first and last prices.
    """
    return price_volatility(log_prices(book, lp=prices.wap_pooled()), chunk_seconds)


def price_volatility(lp: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``bucket_volatility`` from distinct rows of ``log_prices``."""
    border = chunk_returns(lp, chunk_seconds)
    ss, n = _rv_totals(border)
    return (
        border.groupBy(*KEYS)
        .agg(ss.alias("ss"), n.alias("n_returns"))
        .where(F.col("n_returns") > 0)
        .select(*KEYS, F.sqrt("ss").alias("rv"), "n_returns")
    )


def window_volatility(
    book: DataFrame, from_second: int = 300, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """``(stock_id, time_id, n_returns, rv, n_returns_late, rv_late)`` per bucket with a
    return: RV of pooled-WAP returns over the whole bucket and over the returns of
    snapshots at or after ``from_second`` (each still taken against the immediately
    previous snapshot, which may lie before that second)."""
    if from_second % chunk_seconds:
        raise ValueError("from_second must be a multiple of chunk_seconds")
    lp = log_prices(book, lp=prices.wap_pooled())
    border = chunk_returns(lp, chunk_seconds)
    ss, n = _rv_totals(border)
    ss_late, n_late = _rv_totals(border, F.col("_chunk") >= F.lit(from_second // chunk_seconds))
    return (
        border.groupBy(*KEYS)
        .agg(ss.alias("ss"), n.alias("n"), ss_late.alias("ss_late"), n_late.alias("n_late"))
        .where(F.col("n") > 0)
        .select(
            *KEYS,
            F.col("n").cast("bigint").alias("n_returns"),
            F.sqrt("ss").alias("rv"),
            F.col("n_late").cast("bigint").alias("n_returns_late"),
            F.sqrt("ss_late").alias("rv_late"),
        )
    )


def jump_share(book: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``(stock_id, time_id, n_returns, realized_variance, bipower_variation, jump_share)`` per
    bucket with a return.

    A single jump makes one return large and leaves its neighbours as they are, so products of
    neighbouring returns hardly see it: ``bipower_variation``, pi/2 times their sum, measures
    the steady part of the variance, and ``jump_share`` is what is left, at least 0. Both are
    null with a single return. Each return is multiplied by the one before it, which may
    lie chunks earlier.
    """
    lp = log_prices(book, lp=prices.wap_pooled()).select("*", chunk_id(chunk_seconds).alias("_chunk"))
    r = lp.select("*", _chunk_return("lp").alias("r"))
    so_far = chunk_window().rowsBetween(Window.unboundedPreceding, -1)
    present = F.when(F.col("r").isNotNull(), event_order())
    chunks = (
        r.select("*", F.abs(F.col("r") * F.last("r", ignorenulls=True).over(so_far)).alias("product"))
        .groupBy(*KEYS, "_chunk")
        .agg(
            sum_sq(F.col("r")).alias("s"),
            F.count("r").alias("n"),
            F.sum("product").alias("products"),
            F.min_by("r", present).alias("first_r"),
            F.max_by("r", present).alias("last_r"),
            *_edges("lp"),
        )
        .select("*", _border_return("lp").alias("rb"))
    )
    earlier = chunk_order().rowsBetween(Window.unboundedPreceding, -1)
    border = chunks.select("*", F.last(F.coalesce("last_r", "rb"), ignorenulls=True).over(earlier).alias("before"))
    ss, n = _rv_totals(border)
    across = [F.abs(F.col("rb") * F.col("before")), F.abs(F.col("first_r") * F.coalesce("rb", "before"))]
    products = sum((F.coalesce(F.sum(x), F.lit(0.0)) for x in across), F.coalesce(F.sum("products"), F.lit(0.0)))
    total = border.groupBy(*KEYS).agg(n.alias("n_returns"), ss.alias("realized_variance"), products.alias("products"))
    steady = F.when(F.col("n_returns") > 1, F.lit(math.pi / 2) * F.col("products"))
    rest = F.lit(1.0) - F.try_divide("bipower_variation", "realized_variance")
    return total.where("n_returns > 0").select(
        *KEYS, F.col("n_returns").cast("bigint").alias("n_returns"), "realized_variance", steady.alias("bipower_variation")
    ).withColumn("jump_share", F.when(rest.isNotNull(), F.greatest(rest, F.lit(0.0))))


def sampled_volatility(book: DataFrame, step: int = 30) -> DataFrame:
    """``(stock_id, time_id, volatility)`` per bucket with two snapshots or more: the RV of prices
    ``step`` seconds apart, as the root of the mean variance over all ``step`` starting
    seconds. Each series also has the bucket's first and last price.

    Over all starting seconds, every second of the bucket is compared once with the one ``step``
    seconds later. Both prices change only at snapshots, so the bucket is cut where either
    does, and each piece counts as often as it has seconds. A bucket has at most two cuts for
    each of its seconds with a snapshot.
    """
    if not 0 < step <= SECONDS:
        raise ValueError(f"step must be from 1 to {SECONDS}")
    lp = log_prices(book, lp=prices.wap_pooled()).where("lp is not null")
    seconds = lp.groupBy(*KEYS, "seconds_in_bucket").agg(
        F.min_by("lp", "seq").alias("opening"), F.max_by("lp", "seq").alias("price"), F.count("*").alias("n")
    )
    bucket = Window.partitionBy(*KEYS).orderBy("seconds_in_bucket").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    at, price = F.col("seconds_in_bucket"), F.col("price")
    none = F.lit(None).cast("double")
    ends = seconds.select(
        *KEYS, "seconds_in_bucket", "price",
        F.first("seconds_in_bucket").over(bucket).alias("start"),
        F.first("opening").over(bucket).alias("first"),
        F.last("price").over(bucket).alias("last"),
        F.sum("n").over(bucket).alias("n"),
    ).where("n > 1")
    both = F.array(
        F.struct(at.alias("at"), price.alias("now"), none.alias("later")),
        F.struct((at - step).alias("at"), none.alias("now"), price.alias("later")),
    )
    cuts = ends.select(*KEYS, "start", "first", "last", F.inline(both))
    order = Window.partitionBy(*KEYS).orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = cuts.select(
        *KEYS, "start", "first", "last", "at",
        F.last("now", ignorenulls=True).over(so_far).alias("now"),
        F.last("later", ignorenulls=True).over(so_far).alias("later"),
        F.lead("at", 1, SECONDS).over(order).alias("until"),
    )

    def over(change: Column, start: Column, end: Column) -> Column:
        """The squared change for each second of the piece from ``start`` up to ``end``."""
        seconds = F.greatest(F.least("until", end) - F.greatest("at", start), F.lit(0))
        return F.coalesce(F.sum(change * change * seconds), F.lit(0.0))

    start, first, last, now = (F.col(c) for c in ("start", "first", "last", "now"))
    tail = F.lit(SECONDS - step)
    changes = (
        over(F.col("later") - now, start, tail)
        + over(now - first, start, F.least(start + step, F.lit(SECONDS)))
        + over(last - now, F.greatest(start, tail), F.lit(SECONDS))
    )
    # Series that start too late in the bucket to have a price of their own.
    direct = F.greatest(F.max("start") - tail, F.lit(0)) * F.pow(F.max("last") - F.max("first"), 2)
    return pieces.groupBy(*KEYS).agg(F.sqrt((changes + direct) / step).alias("volatility"))


def intraday_profile(book: DataFrame, minute_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``(stock_id, minute, n_buckets, mean_rv, max_rv)``: for each stock and minute of the
    bucket, the distribution over buckets of the RV of that minute's pooled-WAP returns.

    A return belongs to the minute of its snapshot and is taken against the immediately
    previous snapshot of the bucket, which may lie in the minute before. Buckets with no
    return in a minute do not count for it. The per-stock step is a plain aggregate with a
    map-side partial step, so the busiest stock is not gathered in one task.
    """
    lp = log_prices(book, lp=prices.wap_pooled())
    border = chunk_returns(lp, minute_seconds)
    per_minute = border.select(
        *KEYS,
        F.col("_chunk").alias("minute"),
        (F.coalesce(F.col("s"), F.lit(0.0)) + F.coalesce(F.col("rb") * F.col("rb"), F.lit(0.0))).alias("ss"),
        (F.col("n") + F.when(F.col("rb").isNotNull(), 1).otherwise(0)).alias("n"),
    ).where(F.col("n") > 0)
    return per_minute.groupBy("stock_id", "minute").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.avg(F.sqrt("ss")).alias("mean_rv"),
        F.max(F.sqrt("ss")).alias("max_rv"),
    )


def trade_volatility(trades: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per bucket of cleaned prints: ``n_prints``, ``traded_size``, ``order_count``
    (nulls skipped), ``vwap`` (size-weighted mean price) and ``trade_rv``, the RV of
    log returns between consecutive prints (0 when the bucket has one print)."""
    lp = trades.withColumn("lp", log_price(F.col("price")))
    totals = {
        "prints": F.count(F.lit(1)),
        "sizes": F.sum("size"),
        "orders": F.sum("order_count"),
        "notional": F.sum(F.col("price") * F.col("size")),
    }
    border = chunk_returns(lp, chunk_seconds, totals)
    ss, _ = _rv_totals(border)
    return border.groupBy(*KEYS).agg(
        F.sum("prints").alias("n_prints"),
        F.sum("sizes").cast("bigint").alias("traded_size"),
        F.sum("orders").cast("bigint").alias("order_count"),
        prices.safe_div(F.sum("notional"), F.sum("sizes")).alias("vwap"),
        F.sqrt(ss).alias("trade_rv"),
    )


def naive_forecast(book: DataFrame, column: str = "target") -> DataFrame:
    """``(row_id, <column>)``: each bucket's RV as the forecast of the next window's."""
    return bucket_volatility(book).select(
        prices.row_id().alias("row_id"), F.col("rv").alias(column)
    )


def bucket_forecasts(
    book: DataFrame, w1: float = 0.6, w2: float = 0.4, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """``(stock_id, time_id, naive, blended)`` from one pass over the book: the RV of
    ``bucket_volatility``, and ``w1 * RV(wap_level_mean) + w2 * RV(wap_pooled)``. Each is null
    for a bucket that has no return of its kind.

    The blend drops snapshots where the level-mean return is null; the pooled return is not
    used for dropping, and its nulls are skipped by the sum.
    """
    lp = log_prices(book, lp1=prices.wap_level_mean(), lp2=prices.wap_pooled()).select(
        "*", chunk_id(chunk_seconds).alias("_chunk")
    )
    r = lp.select("*", _chunk_return("lp1").alias("r1"), _chunk_return("lp2").alias("r2"))
    kept_r2 = F.when(F.col("r1").isNotNull(), F.col("r2"))
    chunks = r.groupBy(*KEYS, "_chunk").agg(
        sum_sq(F.col("r1")).alias("s1"),
        sum_sq(kept_r2).alias("s2"),
        F.count("r1").alias("n1"),
        sum_sq(F.col("r2")).alias("s"),
        F.count("r2").alias("n"),
        *_edges("lp1"),
        *_edges("lp2"),
    )
    border = chunks.select(
        *KEYS, "s1", "s2", "n1", "s", "n",
        _border_return("lp1").alias("rb1"),
        _border_return("lp2").alias("rb"),
    )
    kept_rb2 = F.when(F.col("rb1").isNotNull(), F.col("rb"))
    ss, n = _rv_totals(border)
    total = border.groupBy(*KEYS).agg(
        ss.alias("ss"),
        n.alias("n"),
        (F.coalesce(F.sum("s1"), F.lit(0.0)) + F.coalesce(sum_sq(F.col("rb1")), F.lit(0.0))).alias("s1"),
        (F.coalesce(F.sum("s2"), F.lit(0.0)) + F.coalesce(sum_sq(kept_rb2), F.lit(0.0))).alias("s2"),
        (F.sum("n1") + F.count("rb1")).alias("n1"),
    )
    blend = F.lit(w1) * F.sqrt("s1") + F.lit(w2) * F.sqrt("s2")
    return total.select(
        *KEYS,
        F.when(F.col("n") > 0, F.sqrt("ss")).alias("naive"),
        F.when(F.col("n1") > 0, blend).alias("blended"),
    )


def bucket_blend(
    book: DataFrame, w1: float = 0.6, w2: float = 0.4, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """``(stock_id, time_id, blend)`` of the buckets that have a blended forecast."""
    both = bucket_forecasts(book, w1, w2, chunk_seconds)
    return both.where(F.col("blended").isNotNull()).select(*KEYS, F.col("blended").alias("blend"))


def blended_forecast(
    book: DataFrame, w1: float = 0.6, w2: float = 0.4, column: str = "target"
) -> DataFrame:
    """``(row_id, <column>)`` from ``bucket_blend``."""
    return bucket_blend(book, w1, w2).select(
        prices.row_id().alias("row_id"), F.col("blend").alias(column)
    )


def bucket_summaries(
    book: DataFrame,
    scope: str = "stock",
    chunk_seconds: int = CHUNK_SECONDS,
    from_second: int = 0,
) -> DataFrame:
    """Stage 1 of the features: one row per bucket with the sums of squares, the mean
    spread and, for ``scope='stock'``, the first and last present level-1 quotes. ``book`` holds
    placeable rows, of which exact repeats count once.

    Everything here depends on the bucket's own rows only, so summaries of new buckets can
    be computed and merged without touching stored rows. Rows are windowed per chunk of
    ``chunk_seconds`` seconds; a chunk table carries returns and quote changes across
    chunk borders inside the bucket.

    With ``from_second`` only snapshots from that second on count, each still compared with
    the snapshot before it; ``in_window`` then tells whether the bucket has any.
    """
    if scope not in ("stock", "bucket"):
        raise ValueError("scope must be 'stock' or 'bucket'")
    if from_second % chunk_seconds:
        raise ValueError("from_second must be a multiple of chunk_seconds")
    q = list(QUOTE_CHANGE_COLUMNS)
    derived = book.select(
        *KEYS,
        "seconds_in_bucket",
        "seq",
        # Hashing skips nulls, so where they are counts too.
        F.xxhash64(*book.columns, *[F.col(c).isNull() for c in book.columns]).alias("_row"),
        chunk_id(chunk_seconds).alias("_chunk"),
        *q,
        log_price(prices.wap_level_mean()).alias("lp1"),
        log_price(prices.wap_pooled()).alias("lp2"),
        prices.bid_ask_spread().alias("bas"),
        prices.log_price_ratio().alias("lpr"),
        prices.log_size_ratio().alias("lsr"),
    )
    # Repeats become neighbours here, so they need no shuffle and no hash table of their own.
    order = Window.partitionBy(*KEYS, "_chunk").orderBy("seconds_in_bucket", "seq", "_row")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = derived.select(
        *KEYS, "_chunk", *q, "lp1", "lp2", "bas", "lpr", "lsr",
        F.lag("_row").over(order).eqNullSafe(F.col("_row")).alias("_repeat"),
        # The position as a plain number lets the chunk aggregate hash its rows in compiled code.
        F.row_number().over(order).alias("_at"),
        (F.col("lp1") - F.lag("lp1").over(order)).alias("r1"),
        (F.col("lp2") - F.lag("lp2").over(order)).alias("r2"),
        *[F.last(F.col(c), ignorenulls=True).over(so_far).alias(f"_g_{c}") for c in q],
        *[F.last(F.col(c), ignorenulls=True).over(before).alias(f"_p_{c}") for c in q],
    ).where("not _repeat")
    at = F.col("_at")
    chunk_aggs = [
        sum_sq(F.col("r1")).alias("s_r1"),
        sum_sq(F.col("r2")).alias("s_r2"),
        *_edges("lp1", at),
        *_edges("lp2", at),
        F.sum("bas").alias("bas_sum"),
        F.count("bas").alias("bas_n"),
        sum_sq(F.col("lpr")).alias("s_lpr"),
        sum_sq(F.col("lsr")).alias("s_lsr"),
    ]
    for c in q:
        chunk_aggs += [
            sum_sq(prices.log_ratio(F.col(f"_g_{c}"), F.col(f"_p_{c}"))).alias(f"s_{c}"),
            F.min_by(F.col(c), F.when(F.col(c).isNotNull(), at)).alias(f"first_{c}"),
            F.max_by(F.col(f"_g_{c}"), at).alias(f"last_{c}"),
        ]
    chunks = rows.groupBy(*KEYS, "_chunk").agg(*chunk_aggs)

    earlier = chunk_order().rowsBetween(Window.unboundedPreceding, -1)
    border = chunks.select(
        "*",
        _border_return("lp1").alias("rb1"),
        _border_return("lp2").alias("rb2"),
        *[
            prices.log_ratio(
                F.col(f"first_{c}"), F.last(F.col(f"last_{c}"), ignorenulls=True).over(earlier)
            ).alias(f"qb_{c}")
            for c in q
        ],
    )

    by_chunk = F.col("_chunk")
    counts = by_chunk >= F.lit(from_second // chunk_seconds)

    def counted(name: str) -> Column:
        return F.when(counts, F.col(name)) if from_second else F.col(name)

    def total(inner: str, edge: str) -> Column:
        return F.coalesce(F.sum(counted(inner)), F.lit(0.0)) + F.coalesce(
            sum_sq(counted(edge)), F.lit(0.0)
        )

    aggs = [
        total("s_r1", "rb1").alias("s_r1"),
        F.try_divide(F.sum(counted("bas_sum")), F.sum(counted("bas_n"))).alias("bas"),
        total("s_r2", "rb2").alias("s_r2"),
        F.sum(counted("s_lpr")).alias("s_lpr"),
        F.sum(counted("s_lsr")).alias("s_lsr"),
    ]
    if from_second:
        aggs.append(F.max(counts).alias("in_window"))
    for c in q:
        aggs.append(total(f"s_{c}", f"qb_{c}").alias(f"s_{c}"))
        if scope == "stock":
            # The change from earlier buckets falls on the first present quote, which may lie
            # before the seconds that count.
            present = F.when(F.col(f"first_{c}").isNotNull(), by_chunk)
            aggs += [
                F.min_by(counted(f"first_{c}"), present).alias(f"first_{c}"),
                F.max_by(F.col(f"last_{c}"), F.when(F.col(f"last_{c}").isNotNull(), by_chunk)).alias(f"last_{c}"),
            ]
    return border.groupBy(*KEYS).agg(*aggs)


def features_from_summaries(
    per_bucket: DataFrame, scope: str = "stock", block_size: int = 4096
) -> DataFrame:
    """Stage 2 of the features: from ``bucket_summaries`` to the nine features.

    With ``scope='stock'`` each bucket's first quote change is taken against the last
    present value of the stock's earlier buckets: the columns ``prev_<quote>`` if there are
    any, else found by ``previous_present`` over the bucket table, which is far smaller than
    the snapshots.
    """
    q = list(QUOTE_CHANGE_COLUMNS)
    if scope == "stock":
        per_bucket = per_bucket if f"prev_{q[0]}" in per_bucket.columns else previous_present(
            per_bucket,
            group="stock_id",
            order="time_id",
            values={f"last_{c}": f"prev_{c}" for c in q},
            block_size=block_size,
        )
        quote = {
            c: rv(
                F.coalesce(F.col(f"s_{c}"), F.lit(0.0))
                + F.coalesce(
                    F.pow(prices.log_ratio(F.col(f"first_{c}"), F.col(f"prev_{c}")), 2),
                    F.lit(0.0),
                )
            )
            for c in q
        }
    else:
        quote = {c: rv(F.col(f"s_{c}")) for c in q}
    if "in_window" in per_bucket.columns:
        per_bucket = per_bucket.where("in_window")

    out = {
        "log_return1": rv(F.col("s_r1")),
        "bas": F.col("bas"),
        "log_return2": rv(F.col("s_r2")),
        **{f"log_return_{c}": quote[c] for c in q},
        "log_ask_1_div_bid_1": rv(F.col("s_lpr")),
        "log_ask_1_div_bid_1_size": rv(F.col("s_lsr")),
    }
    return per_bucket.select(*KEYS, *[out[name].alias(name) for name in FEATURE_COLUMNS])


def bucket_features(
    book: DataFrame,
    scope: str = "stock",
    block_size: int = 4096,
    chunk_seconds: int = CHUNK_SECONDS,
    from_second: int = 0,
) -> DataFrame:
    """The nine model features per bucket, ``(stock_id, time_id, *FEATURE_COLUMNS)``.

    ``scope='stock'`` lets the four quote-change features run along the stock's whole
    history ordered by ``(time_id, seconds_in_bucket, seq)``, so a bucket's first change
    compares with the last known value of earlier buckets. ``scope='bucket'`` restarts
    them in every bucket. ``from_second`` confines them to the bucket's later seconds; buckets
    without snapshots there are absent.
    """
    summaries = bucket_summaries(book, scope, chunk_seconds, from_second)
    if scope == "stock":
        # Stage 2 reads the bucket table twice (inside and across blocks); checkpointing
        # it keeps the snapshot pipeline to a single run.
        summaries = checkpointed(book.sparkSession, summaries)
    return features_from_summaries(summaries, scope, block_size)
