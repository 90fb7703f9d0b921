"""Per-bucket and per-stock summary statistics.

Per-bucket statistics use Spark's exact ``median``: a bucket's values are few and buckets
do not grow with the data. Per-stock medians use ``group_median``, which stays exact but
never buffers a whole stock in one task; the ``approx`` variants use mergeable quantile
sketches (``percentile_approx``) whose memory is fixed whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvol.session import checkpointed

KEYS = ["stock_id", "time_id"]
APPROX_ACCURACY = 10000


def _median(col: str, approx: bool) -> Column:
    # Both return double for a double input, so no cast is needed around the aggregate.
    if approx:
        return F.percentile_approx(F.col(col).cast("double"), 0.5, APPROX_ACCURACY)
    return F.median(F.col(col).cast("double"))


def price_stats(approx: bool = False) -> list[tuple[str, Column]]:
    """Twelve ``(name, aggregate)`` price statistics: level-1 min, mean, median and
    level-2 max, mean, median, for bid then ask."""
    out = []
    for side in ("bid", "ask"):
        p1, p2 = f"{side}_price1", f"{side}_price2"
        out += [
            (f"{p1}_min", F.min(p1)),
            (f"{p1}_mean", F.avg(p1)),
            (f"{p1}_median", _median(p1, approx)),
            (f"{p2}_max", F.max(p2)),
            (f"{p2}_mean", F.avg(p2)),
            (f"{p2}_median", _median(p2, approx)),
        ]
    return out


def price_stat_columns(approx: bool = False) -> list[Column]:
    return [agg.alias(name) for name, agg in price_stats(approx)]


PRICE_STAT_COLUMNS = [
    f"{side}_price{lvl}_{stat}"
    for side in ("bid", "ask")
    for lvl, stats in ((1, ("min", "mean", "median")), (2, ("max", "mean", "median")))
    for stat in stats
]


def book_price_stats(book: DataFrame, approx: bool = False) -> DataFrame:
    """``(stock_id, time_id, *PRICE_STAT_COLUMNS)`` per bucket of a cleaned book."""
    return book.groupBy(*KEYS).agg(*price_stat_columns(approx))


TRADE_FIELDS = (
    ("sec_in_bucket", "seconds_in_bucket"),
    ("price", "price"),
    ("size", "size"),
    ("order", "order_count"),
)


def trade_stat_columns(approx: bool = False) -> list[Column]:
    cols = []
    cols += [F.avg(src).alias(f"mean_{name}") for name, src in TRADE_FIELDS]
    cols += [F.max(src).alias(f"max_{name}") for name, src in TRADE_FIELDS]
    cols += [F.min(src).alias(f"min_{name}") for name, src in TRADE_FIELDS[:2]]
    cols += [_median(src, approx).alias(f"median_{name}") for name, src in TRADE_FIELDS]
    return cols


TRADE_STAT_COLUMNS = (
    [f"mean_{n}" for n, _ in TRADE_FIELDS]
    + [f"max_{n}" for n, _ in TRADE_FIELDS]
    + [f"min_{n}" for n, _ in TRADE_FIELDS[:2]]
    + [f"median_{n}" for n, _ in TRADE_FIELDS]
)


def trade_stats(trades: DataFrame, approx: bool = False) -> DataFrame:
    """Fourteen per-bucket statistics of cleaned trade prints."""
    return trades.groupBy(*KEYS).agg(*trade_stat_columns(approx))


def group_median(
    df: DataFrame,
    by: list[str],
    value: str,
    accuracy: int = APPROX_ACCURACY,
    materialize: bool = True,
) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even
    count), as ``(*by, median)``, without gathering a group in one task.

    Pass 1 takes each group's count and two sketch quantiles just below and above the
    middle; their rank error is bounded by ``n / accuracy``, so the middle ranks lie
    between them. Pass 2 counts the values below the lower bound and ranks only the
    distinct values inside the band, a table about ``accuracy`` times smaller than the
    group. Groups the band would miss fall back to Spark's exact median.
    """
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # Both passes and the fallback read the values; checkpoint the narrow value table so
    # whatever produced it runs once.
    if materialize:
        vals = checkpointed(df.sparkSession, vals)
    margin = 3.0 / accuracy
    bounds = vals.groupBy(*by).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", max(0.0, 0.5 - margin), accuracy).alias("_lo"),
        F.percentile_approx("_v", min(1.0, 0.5 + margin), accuracy).alias("_hi"),
    )
    tagged = vals.join(bounds, by)
    below = tagged.groupBy(*by).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    band = (
        tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy(*by, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    before = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        band.withColumn("_start", F.coalesce(F.sum("_c").over(before), F.lit(0)))
        .join(bounds.select(*by, "_n"), by)
        .join(below, by)
    )
    start = F.col("_below") + F.col("_start")
    end = start + F.col("_c") - 1
    k1 = F.floor((F.col("_n") - 1) / 2)
    k2 = F.floor(F.col("_n") / 2)
    picked = ranked.groupBy(*by).agg(
        F.max(F.when((start <= k1) & (k1 <= end), F.col("_v"))).alias("_a"),
        F.max(F.when((start <= k2) & (k2 <= end), F.col("_v"))).alias("_b"),
    )
    found = picked.where(F.col("_a").isNotNull() & F.col("_b").isNotNull()).select(
        *by, (F.col("_a") + (F.col("_b") - F.col("_a")) * F.lit(0.5)).alias("median")
    )
    missed = bounds.select(*by).join(found.select(*by), by, "left_anti")
    fallback = (
        vals.join(missed, by, "left_semi").groupBy(*by).agg(F.median("_v").alias("median"))
    )
    return found.unionByName(fallback)


def distribution(
    df: DataFrame, by: list[str], value: str, approx_median: bool = False
) -> DataFrame:
    """``(*by, n, mean, median, std, min, max, sum)`` of ``value`` per group.

    ``std`` is the sample deviation (null for a single value); ``n`` counts present values.
    """
    if not approx_median:
        # The moments and the two passes of the exact median all read these values.
        df = checkpointed(df.sparkSession, df.select(*by, value))
    v = F.col(value)
    moments = df.groupBy(*by).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.sum(v).alias("sum"),
        *([_median(value, True).alias("median")] if approx_median else []),
    )
    if approx_median:
        return moments
    return moments.join(group_median(df, by, value, materialize=False), by, "left")


def target_stats(labels: DataFrame, approx: bool = False) -> DataFrame:
    """Per stock: mean, median, std, count and sum of the labels."""
    d = distribution(labels, ["stock_id"], "target", approx_median=approx)
    return d.select(
        "stock_id",
        "mean",
        "median",
        "std",
        F.col("n").cast("bigint").alias("count"),
        "sum",
    )


def volatility_summary(rv: DataFrame) -> DataFrame:
    """Per stock: distribution of per-bucket realized volatility ``rv``."""
    d = distribution(rv, ["stock_id"], "rv")
    return d.select(
        "stock_id",
        F.col("n").cast("bigint").alias("n_buckets"),
        F.col("mean").alias("mean_rv"),
        F.col("median").alias("median_rv"),
        F.col("std").alias("std_rv"),
        F.col("min").alias("min_rv"),
        F.col("max").alias("max_rv"),
    )


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def volatility_quantiles_approx(rv: DataFrame, probs: list[float] = DECILES) -> DataFrame:
    """``(stock_id, p, n_buckets, q)``: sketch quantiles of per-bucket RV per stock."""
    q = rv.groupBy("stock_id").agg(
        F.count("rv").alias("n_buckets"),
        F.percentile_approx("rv", probs, APPROX_ACCURACY).alias("_qs"),
    )
    return q.select(
        "stock_id",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_qs").alias("q"))).alias("_i", "_pq"),
        "n_buckets",
    ).select(
        "stock_id",
        F.col("_pq.p").alias("p"),
        F.col("n_buckets").cast("bigint").alias("n_buckets"),
        F.col("_pq.q").cast("double").alias("q"),
    )
