"""Properties over generated books: order and partitioning independence, scale invariance,
the WAP bound, and agreement of the scalable operators with their direct forms."""

import math
import random

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.golden import golden_book
from tickvol.functions.prices import log_ratio
from tickvol.operators import snapshots, stats, volatility
from tickvol.operators.ordering import ordered_holdout, ordered_positions
from tickvol.operators.returns import previous_present
from tickvol.sources.schemas import BOOK_SCHEMA

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def random_book(seed: int, n: int = 120, null_share: float = 0.3):
    """Made-up snapshots over 3 stocks and a few buckets, with nulls, zeros and ties."""
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        s, t = rng.randrange(3), rng.choice([0, 2, 3, 7, 9, 40])
        sec = rng.randrange(0, 20)
        mid = 1 + rng.random() / 10

        def maybe(x):
            return None if rng.random() < null_share else x

        rows.append(
            (
                s,
                t,
                sec,
                maybe(mid - 0.001),
                maybe(mid + 0.001),
                maybe(mid - 0.002),
                maybe(mid + 0.002),
                maybe(rng.randrange(0, 50)),
                maybe(rng.randrange(0, 50)),
                rng.randrange(0, 50),
                rng.randrange(0, 50),
                seq,
            )
        )
    return rows


def one_window_quote_features(spark, book):
    """The quote-change RVs with one window over each stock's whole history."""
    hist = Window.partitionBy("stock_id").orderBy("time_id", "seconds_in_bucket", "seq")
    running = hist.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = ["bid_price1", "ask_price1", "bid_size1", "ask_size1"]
    f = book.select(
        "stock_id", "time_id", "seconds_in_bucket", "seq",
        *[F.last(c, ignorenulls=True).over(running).alias(f"f_{c}") for c in cols],
    )
    ch = f.select(
        "stock_id", "time_id",
        *[log_ratio(F.col(f"f_{c}"), F.lag(f"f_{c}").over(hist)).alias(c) for c in cols],
    )
    return ch.groupBy("stock_id", "time_id").agg(
        *[F.sqrt(F.coalesce(F.sum(F.col(c) * F.col(c)), F.lit(0.0))).alias(f"log_return_{c}") for c in cols]
    )


@SETTINGS
@given(st.integers(0, 10_000))
def test_bucket_summary_plan_equals_one_window_form(spark, seed):
    book = spark.createDataFrame(random_book(seed), BOOK_SCHEMA)
    cols = ["log_return_bid_price1", "log_return_ask_price1", "log_return_bid_size1", "log_return_ask_size1"]
    got = volatility.bucket_features(book, block_size=4).select("stock_id", "time_id", *cols)
    assert_same_rows(got.collect(), one_window_quote_features(spark, book).collect())


@SETTINGS
@given(st.integers(0, 10_000), st.integers(1, 7))
def test_features_do_not_depend_on_order_or_partitioning(spark, seed, parts):
    rows = random_book(seed)
    book = spark.createDataFrame(rows, BOOK_SCHEMA)
    shuffled = rows[:]
    random.Random(seed + 1).shuffle(shuffled)
    other = spark.createDataFrame(shuffled, BOOK_SCHEMA).repartition(parts)
    assert_same_rows(
        volatility.bucket_features(other).collect(), volatility.bucket_features(book).collect()
    )


@SETTINGS
@given(st.integers(0, 10_000), st.floats(0.01, 100.0))
def test_rv_unchanged_when_prices_scaled(spark, seed, k):
    book = spark.createDataFrame(random_book(seed, null_share=0.05), BOOK_SCHEMA)
    scaled = book.select(
        *[
            (F.col(c) * F.lit(k)).alias(c) if c.startswith(("bid_price", "ask_price")) else F.col(c)
            for c in book.columns
        ]
    )
    assert_same_rows(
        volatility.naive_forecast(scaled).collect(), volatility.naive_forecast(book).collect(), tol=1e-7
    )


@SETTINGS
@given(st.integers(0, 10_000))
def test_pooled_wap_between_lowest_bid_and_highest_ask(spark, seed):
    rows = [r for r in random_book(seed, null_share=0.0) if min(r[7:11]) > 0]
    book = spark.createDataFrame(rows, BOOK_SCHEMA)
    bad = snapshots.snapshot_prices(book).join(book, ["seq", "stock_id", "time_id"]).where(
        (F.col("wap2") < F.least("bid_price1", "bid_price2") - 1e-12)
        | (F.col("wap2") > F.greatest("ask_price1", "ask_price2") + 1e-12)
    )
    assert bad.count() == 0


@SETTINGS
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=300), st.integers(2, 40))
def test_group_median_is_exact(spark, values, accuracy):
    rng = random.Random(len(values))
    # Made-up groups of generated values.
    rows = [(rng.randrange(3), float(v)) for v in values]
    df = spark.createDataFrame(rows, "g int, v double")
    got = stats.group_median(df, ["g"], "v", accuracy=accuracy).collect()
    expected = pd.DataFrame(rows, columns=["g", "v"]).groupby("g").v.median()
    assert {r.g: r.median for r in got} == pytest_approx(expected.to_dict())


def pytest_approx(d):
    import pytest

    return pytest.approx(d, rel=1e-12, abs=1e-12)


@SETTINGS
@given(st.integers(1, 60), st.integers(1, 9))
def test_ordered_positions_and_holdout(spark, n, parts):
    # Made-up bucket keys.
    keys = [(s, t) for s in range(4) for t in range(n)]
    random.Random(n).shuffle(keys)
    df = spark.createDataFrame(keys, "stock_id int, time_id int").repartition(parts)
    pos = ordered_positions(spark, df, ["stock_id", "time_id"], partitions=parts).collect()
    got = sorted((r._pos, r.stock_id, r.time_id) for r in pos)
    assert got == [(i + 1, s, t) for i, (s, t) in enumerate(sorted(keys))]
    split = {(r.stock_id, r.time_id): r.part for r in ordered_holdout(spark, df).collect()}
    h = math.ceil(0.2 * len(keys) - 1e-12)
    assert [split[k] for k in sorted(keys)] == ["train"] * (len(keys) - h) + ["holdout"] * h


def test_few_rows_are_ordered_in_few_tasks(spark):
    rows = spark.range(1000).select((-F.col("id")).alias("time_id"))
    pos = ordered_positions(spark, rows, ["time_id"])
    assert pos.rdd.getNumPartitions() == 1
    assert sorted((r._pos, r.time_id) for r in pos.collect()) == [(i + 1, i - 999) for i in range(1000)]


def test_eleven_rows_give_eight_and_three(spark):
    df = spark.createDataFrame([(0, t) for t in range(11)], "stock_id int, time_id int")
    parts = [r.part for r in ordered_holdout(spark, df).orderBy("time_id").collect()]
    assert parts == ["train"] * 8 + ["holdout"] * 3


@SETTINGS
@given(st.integers(0, 10_000), st.integers(1, 5))
def test_previous_present_matches_direct_lag(spark, seed, block):
    rng = np.random.default_rng(seed)
    rows = [
        (int(g), int(t), None if rng.random() < 0.4 else float(rng.integers(0, 9)))
        for g in range(3)
        for t in sorted(rng.choice(50, size=12, replace=False))
    ]
    df = spark.createDataFrame(rows, "g int, t int, v double")
    got = previous_present(df, "g", "t", {"v": "p"}, block_size=block).collect()
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select("g", "t", "v", F.last("v", ignorenulls=True).over(w).alias("p")).collect()
    assert_same_rows(got, expected)


def test_golden_book_features_are_finite_or_null(spark):
    for r in volatility.bucket_features(golden_book(spark)).collect():
        assert all(v is None or math.isfinite(v) for v in r[2:])


@SETTINGS
@given(st.integers(0, 10_000), st.sampled_from([1, 3, 7, 600]))
def test_chunk_width_does_not_change_results(spark, seed, width):
    book = spark.createDataFrame(random_book(seed), BOOK_SCHEMA)
    assert_same_rows(
        volatility.bucket_features(book, chunk_seconds=width).collect(),
        volatility.bucket_features(book).collect(),
    )
    assert_same_rows(
        volatility.bucket_volatility(book, chunk_seconds=width).collect(),
        volatility.bucket_volatility(book).collect(),
    )
    assert_same_rows(
        volatility.bucket_blend(book, chunk_seconds=width).collect(),
        volatility.bucket_blend(book).collect(),
    )


@SETTINGS
@given(st.integers(0, 10_000), st.sampled_from([1, 4, 600]))
def test_row_level_returns_do_not_depend_on_chunk_width(spark, seed, width):
    rows = random_book(seed)
    book = spark.createDataFrame(rows, BOOK_SCHEMA)
    # The history may hold repeats: append copies of a few rows.
    history = spark.createDataFrame(rows + rows[:10], BOOK_SCHEMA)
    assert_same_rows(
        snapshots.snapshot_returns(book, history, chunk_seconds=width).collect(),
        snapshots.snapshot_returns(book, chunk_seconds=600).collect(),
    )
    assert_same_rows(
        snapshots.book_returns(book, history, chunk_seconds=width).collect(),
        snapshots.book_returns(book, chunk_seconds=600).collect(),
    )
    assert_same_rows(
        snapshots.book_returns_with_rv(book, history).collect(),
        snapshots.book_returns_with_rv(book).collect(),
    )


@SETTINGS
@given(st.integers(0, 10_000), st.sampled_from([1, 5]))
def test_quotes_in_force_do_not_depend_on_chunk_width(spark, seed, width):
    from tickvol.operators.trades import quotes_in_force
    from tickvol.sources.schemas import TRADE_SCHEMA

    rng = random.Random(seed)
    book = spark.createDataFrame(random_book(seed, n=60), BOOK_SCHEMA)
    # Made-up prints over the same buckets and seconds.
    prints = [
        (rng.randrange(3), rng.choice([0, 2, 3, 7, 9, 40]), rng.randrange(0, 25), 1 + rng.random() / 10,
         rng.randrange(1, 9), None, 1000 + i)
        for i in range(40)
    ]
    trades = spark.createDataFrame(prints, TRADE_SCHEMA)
    assert_same_rows(
        quotes_in_force(trades, book, chunk_seconds=width).collect(),
        quotes_in_force(trades, book, chunk_seconds=600).collect(),
    )
