"""Per-snapshot derived values: prices, returns, quote changes and bucket statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvol.functions import prices
from tickvol.operators.returns import (
    KEYS,
    bucket_window,
    event_order,
    event_position,
    log_price,
    previous_present,
)
from tickvol.operators.volatility import (
    CHUNK_SECONDS,
    chunk_id,
    chunk_order,
    chunk_returns,
    chunk_window,
    log_prices,
)
from tickvol.operators.stats import price_stat_columns, price_stats
from tickvol.session import checkpointed
from tickvol.sources.schemas import BOOK_COLUMNS, QUOTE_CHANGE_COLUMNS


def snapshot_prices(book: DataFrame) -> DataFrame:
    """Two WAPs, relative spread and log price and size ratios of each snapshot."""
    return book.select(
        "seq",
        *KEYS,
        "seconds_in_bucket",
        prices.wap_level_mean().alias("wap1"),
        prices.wap_pooled().alias("wap2"),
        prices.bid_ask_spread().alias("bas"),
        prices.log_price_ratio().alias("log_ask_1_div_bid_1"),
        prices.log_size_ratio().alias("log_ask_1_div_bid_1_size"),
    )


def with_pooled_returns(book: DataFrame) -> DataFrame:
    """Cleaned rows plus ``wap`` (pooled) and its within-bucket ``log_return``, with one
    window per bucket (used for single-bucket drill-downs)."""
    w = book.select(*BOOK_COLUMNS, prices.wap_pooled().alias("wap"))
    return w.select("*", log_return_of("wap").alias("log_return"))


def log_return_of(price_column: str):
    lp = log_price(F.col(price_column))
    return lp - F.lag(lp).over(bucket_window())


def _chunk_edges(history: DataFrame, chunk_seconds: int, lps: dict, carried: list[str]) -> DataFrame:
    """Per chunk of each bucket, from placeable rows that may still hold repeats: the last
    value of each log price and the last present value of each carried column. Repeats
    share their position, so they do not change a last value, and this is a plain
    aggregate with a map-side partial step instead of another replay-removal shuffle."""
    cols = [*KEYS, "seconds_in_bucket", "seq", *carried]
    h = history.select(*cols, *[expr.alias(name) for name, expr in lps.items()])
    h = h.withColumn("_chunk", chunk_id(chunk_seconds))
    return h.groupBy(*KEYS, "_chunk").agg(
        *[F.max_by(F.col(n), event_position()).alias(f"last_{n}") for n in lps],
        *[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), event_position())).alias(f"last_{c}")
            for c in carried
        ],
    )


def book_returns(
    book: DataFrame, history: DataFrame | None = None, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """Snapshots with a pooled-WAP return, plus ``wap``, ``log_return`` and ``row_id``.

    Rows are windowed per chunk of ``chunk_seconds`` seconds; a chunk's first row takes
    its previous price from the table of chunk edges, built from ``history`` (placeable
    rows of the same book, repeats allowed; defaults to ``book``).
    """
    edges = _chunk_edges(history if history is not None else book, chunk_seconds,
                         {"lp": log_price(prices.wap_pooled())}, [])
    prev = edges.select(*KEYS, "_chunk", F.lag("last_lp").over(chunk_order()).alias("_prev_lp"))
    return _returns_after(book, prev, chunk_seconds)


def _returns_after(book: DataFrame, prev: DataFrame, chunk_seconds: int, *added: str) -> DataFrame:
    """``book_returns`` given each chunk's previous log price in ``prev``, whose ``added``
    columns come last."""
    rows = book.select(
        *BOOK_COLUMNS,
        prices.wap_pooled().alias("wap"),
        chunk_id(chunk_seconds).alias("_chunk"),
    ).withColumn("_lp", log_price(F.col("wap")))
    w = rows.select(
        "*",
        F.lag("_lp").over(chunk_window()).alias("_lag_lp"),
        F.lag("seq").over(chunk_window()).alias("_lag_seq"),
    )
    j = w.join(prev, [*KEYS, "_chunk"], "left")
    before = F.when(F.col("_lag_seq").isNull(), F.col("_prev_lp")).otherwise(F.col("_lag_lp"))
    r = j.select(*BOOK_COLUMNS, "wap", (F.col("_lp") - before).alias("log_return"), *added)
    return r.where(F.col("log_return").isNotNull()).select(
        *BOOK_COLUMNS, "wap", "log_return", prices.row_id().alias("row_id"), *added
    )


def book_returns_with_rv(
    book: DataFrame, history: DataFrame | None = None, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """``book_returns`` rows, each with its own bucket's realized volatility.

    The chunk table that gives each chunk its previous price also sums the bucket's squared
    returns, so the rows are joined once, by chunk, and no bucket is gathered.
    """
    lp = log_prices(history if history is not None else book, lp=prices.wap_pooled())
    bucket = Window.partitionBy(*KEYS)  # one row per chunk
    squares = F.coalesce("s", F.lit(0.0)) + F.coalesce(F.col("rb") * F.col("rb"), F.lit(0.0))
    prev = chunk_returns(lp, chunk_seconds).select(
        *KEYS, "_chunk", F.col("prev_lp").alias("_prev_lp"),
        F.sqrt(F.sum(squares).over(bucket)).alias("realized_volatility"),
    )
    return _returns_after(book, prev, chunk_seconds, "realized_volatility")


def by_second(book: DataFrame, last_second: int = 599) -> DataFrame:
    """Each bucket of a cleaned book on an even grid: one row per second from its first
    snapshot to ``last_second`` with the quotes then standing, copied unchanged from the
    latest snapshot at or before it (``snapshot_second``), and the number of snapshots on
    that very second.

    Snapshots are first reduced to one per second, so the window over a bucket has at most
    600 rows.
    """
    quotes = [c for c in BOOK_COLUMNS if c not in (*KEYS, "seconds_in_bucket", "seq")]
    seconds = book.groupBy(*KEYS, F.col("seconds_in_bucket").alias("snapshot_second")).agg(
        *[F.max_by(c, "seq").alias(c) for c in quotes], F.count(F.lit(1)).alias("n")
    )
    following = F.lead("snapshot_second", 1, last_second + 1).over(
        Window.partitionBy(*KEYS).orderBy("snapshot_second")
    )
    grid = seconds.withColumn("until", following - 1).withColumn(
        "seconds_in_bucket", F.explode(F.sequence("snapshot_second", "until"))
    )
    own = F.col("snapshot_second") == F.col("seconds_in_bucket")
    return grid.select(
        *KEYS, "seconds_in_bucket", *quotes, "snapshot_second",
        F.when(own, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("n_snapshots"),
    )


def rows_with_bucket_stats(book: DataFrame) -> DataFrame:
    """Each snapshot with its bucket's twelve price statistics, as window aggregates so
    the rows and their statistics share one exchange."""
    bucket = Window.partitionBy(*KEYS)
    return book.select(*BOOK_COLUMNS, *[agg.over(bucket).alias(name) for name, agg in price_stats()])


def snapshot_returns(
    book: DataFrame,
    history: DataFrame | None = None,
    block_size: int = 4096,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Per snapshot: returns of both WAPs and log changes of the level-1 quotes.

    The quote changes carry each column forward over nulls along the stock's whole history
    and compare with the previous row even across buckets. Rows are windowed per chunk of
    ``chunk_seconds`` seconds of a bucket. What a chunk's rows need from earlier rows comes
    from the chunk edges of ``history`` (placeable rows of the same book, repeats allowed;
    defaults to ``book``): the previous chunk's last WAPs within the bucket, and the last
    present quotes of all earlier chunks of the stock through ``previous_present``.
    """
    q = list(QUOTE_CHANGE_COLUMNS)
    lps = {"lp1": log_price(prices.wap_level_mean()), "lp2": log_price(prices.wap_pooled())}
    edges = _chunk_edges(history if history is not None else book, chunk_seconds, lps, q)
    span = 599 // chunk_seconds + 1
    edges = checkpointed(
        book.sparkSession,
        edges.withColumn("_pos", F.col("time_id").cast("long") * F.lit(span) + F.col("_chunk")),
    )
    within = edges.select(
        *KEYS, "_chunk", *[F.lag(f"last_{n}").over(chunk_order()).alias(f"_prev_{n}") for n in lps]
    )
    across = previous_present(
        edges.select(*KEYS, "_chunk", "_pos", *[f"last_{c}" for c in q]),
        "stock_id", "_pos", {f"last_{c}": f"_prev_{c}" for c in q}, block_size,
    )
    prev = within.join(
        across.select(*KEYS, "_chunk", *[f"_prev_{c}" for c in q]), [*KEYS, "_chunk"], "left"
    )

    rows = book.select(
        *KEYS, "seconds_in_bucket", "seq", *q,
        chunk_id(chunk_seconds).alias("_chunk"),
        *[expr.alias(n) for n, expr in lps.items()],
    )
    running = chunk_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w1 = rows.select(
        "*",
        F.lag("seq").over(chunk_window()).alias("_lag_seq"),
        *[F.lag(n).over(chunk_window()).alias(f"_lag_{n}") for n in lps],
        *[F.last(F.col(c), ignorenulls=True).over(running).alias(f"_g_{c}") for c in q],
    )
    w2 = w1.select("*", *[F.lag(f"_g_{c}").over(chunk_window()).alias(f"_gp_{c}") for c in q])
    j = w2.join(prev, [*KEYS, "_chunk"], "left")
    first = F.col("_lag_seq").isNull()

    def wap_return(n: str):
        return F.col(n) - F.when(first, F.col(f"_prev_{n}")).otherwise(F.col(f"_lag_{n}"))

    return j.select(
        "seq",
        *KEYS,
        "seconds_in_bucket",
        wap_return("lp1").alias("log_return1"),
        wap_return("lp2").alias("log_return2"),
        *[
            prices.log_ratio(
                F.coalesce(F.col(f"_g_{c}"), F.col(f"_prev_{c}")),
                F.coalesce(F.col(f"_gp_{c}"), F.col(f"_prev_{c}")),
            ).alias(f"log_return_{c}")
            for c in q
        ],
    )


def bucket_drilldown(book: DataFrame) -> DataFrame:
    """One row per bucket of ``book`` (normally one bucket): its first snapshot with a
    return, the RV over snapshots with a return, and the twelve price statistics over
    those same snapshots."""
    r = with_pooled_returns(book).where(F.col("log_return").isNotNull())
    first = F.min_by(
        F.struct("seq", "seconds_in_bucket", "wap", "log_return"), event_order()
    ).alias("_first")
    agg = r.groupBy(*KEYS).agg(
        first,
        F.sqrt(F.sum(F.col("log_return") * F.col("log_return"))).alias("realized_volatility"),
        *price_stat_columns(),
    )
    stat_names = [c for c in agg.columns if c not in (*KEYS, "_first", "realized_volatility")]
    return agg.select(
        *KEYS,
        "_first.seq",
        "_first.seconds_in_bucket",
        "_first.wap",
        "_first.log_return",
        "realized_volatility",
        *stat_names,
    )


def wap_series(book: DataFrame) -> DataFrame:
    """Per snapshot of ``book`` (normally one bucket): position, quotes, WAP and return."""
    r = with_pooled_returns(book)
    return r.select(
        F.row_number().over(bucket_window()).cast("int").alias("position"),
        "seq",
        "seconds_in_bucket",
        "bid_price1",
        "bid_price2",
        "wap",
        "log_return",
    )
