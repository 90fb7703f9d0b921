"""Hand-computed values on the golden book, and one case per semantic decision."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.golden import BLENDED, FEATURES, GOLDEN_PER_ROW, GOLDEN_ROWS, NAIVE, golden_book
from tickvol.operators import snapshots, stats, volatility
from tickvol.operators.cleaning import clean
from tickvol.sources.schemas import FEATURE_COLUMNS

TOL = 1e-8


def _approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= TOL


def test_per_row_prices_and_changes(spark):
    book = golden_book(spark)
    prices = {r.seq: r for r in snapshots.snapshot_prices(book).collect()}
    rets = {r.seq: r for r in snapshots.snapshot_returns(book).collect()}
    for seq, (w1, w2, bas, r2, qbp) in GOLDEN_PER_ROW.items():
        assert _approx(prices[seq].wap1, w1)
        assert _approx(prices[seq].wap2, w2)
        assert _approx(prices[seq].bas, bas)
        assert _approx(rets[seq].log_return2, r2)
        assert _approx(rets[seq].log_return_bid_price1, qbp)


def test_naive_and_blended_forecasts(spark):
    book = golden_book(spark)
    naive = {r.row_id: r.target for r in volatility.naive_forecast(book).collect()}
    blended = {r.row_id: r.target for r in volatility.blended_forecast(book).collect()}
    # The one-row bucket 0-11 has no return, so it is absent from both forecasts.
    assert set(naive) == set(NAIVE)
    assert set(blended) == set(BLENDED)
    for k in NAIVE:
        assert _approx(naive[k], NAIVE[k])
        assert _approx(blended[k], BLENDED[k])


def test_nine_features(spark):
    rows = volatility.bucket_features(golden_book(spark)).collect()
    got = {(r.stock_id, r.time_id): tuple(r[c] for c in FEATURE_COLUMNS) for r in rows}
    assert set(got) == set(FEATURES)
    for key, expected in FEATURES.items():
        for a, b in zip(got[key], expected):
            assert _approx(a, b), (key, got[key], expected)


def test_shuffled_and_repartitioned_input_gives_same_features(spark):
    book = golden_book(spark)
    base = sorted(volatility.bucket_features(book).collect())
    shuffled = book.orderBy(F.rand(7)).repartition(5)
    assert sorted(volatility.bucket_features(shuffled).collect()) == base


def test_bucket_scope_restarts_quote_changes(spark):
    rows = snapshots.snapshot_returns(golden_book(spark)).collect()
    assert {r.seq: r.log_return_bid_price1 for r in rows}[3] is not None
    feats = {
        (r.stock_id, r.time_id): r
        for r in volatility.bucket_features(golden_book(spark), scope="bucket").collect()
    }
    # Only within-bucket changes remain: bucket 0-5 has one change, ln(110/109).
    assert _approx(feats[(0, 5)].log_return_bid_price1, abs(math.log(110 / 109)))
    assert feats[(0, 11)].log_return_bid_price1 == 0.0


def test_tiny_block_size_matches_default(spark):
    book = golden_book(spark)
    a = sorted(volatility.bucket_features(book).collect())
    b = sorted(volatility.bucket_features(book, block_size=2).collect())
    assert a == b


def test_null_price_blanks_returns_and_is_carried_in_quote_changes(spark):
    # Made-up snapshots: one bucket with a missing bid in the middle.
    rows = [
        (0, 3, 1, 0, 100, 101, 99, 102, 10, 10, 10, 10),
        (1, 3, 1, 1, None, 101, 99, 102, 10, 10, 10, 10),
        (2, 3, 1, 2, 110, 111, 109, 112, 10, 10, 10, 10),
    ]
    book = golden_book(spark, rows)
    r = {x.seq: x for x in snapshots.snapshot_returns(book).collect()}
    assert r[0].log_return1 is None and r[1].log_return1 is None and r[2].log_return1 is None
    assert r[0].log_return_bid_price1 is None
    assert r[1].log_return_bid_price1 == 0.0
    assert _approx(r[2].log_return_bid_price1, math.log(1.1))


def test_zero_sizes_give_nulls_without_error(spark):
    # Made-up snapshots with empty levels.
    rows = [
        (0, 0, 0, 0, 99, 101, 98, 103, 10, 10, 0, 0),
        (1, 0, 0, 1, 99, 101, 98, 103, 0, 0, 0, 0),
    ]
    p = {x.seq: x for x in snapshots.snapshot_prices(golden_book(spark, rows)).collect()}
    assert p[0].wap1 is None
    assert _approx(p[0].wap2, (99 * 10 + 101 * 10) / 20)
    assert p[1].wap1 is None and p[1].wap2 is None and p[1].log_ask_1_div_bid_1_size is None


def test_book_returns_with_rv_carries_own_bucket_value(spark):
    rows = snapshots.book_returns_with_rv(golden_book(spark)).collect()
    assert sorted(r.seq for r in rows) == [1, 2, 4, 7]
    by_row = {r.seq: r.realized_volatility for r in rows}
    assert _approx(by_row[1], NAIVE["0-0"]) and _approx(by_row[2], NAIVE["0-0"])
    assert _approx(by_row[4], NAIVE["0-5"]) and by_row[7] == 0.0


def test_exact_repeats_count_once(spark):
    doubled = golden_book(spark, GOLDEN_ROWS + GOLDEN_ROWS[:3])
    got = sorted(volatility.naive_forecast(clean(doubled)).collect())
    assert got == sorted(volatility.naive_forecast(clean(golden_book(spark))).collect())


def test_target_stats_example_and_single_label(spark):
    # Made-up labels for the test.
    labels = spark.createDataFrame(
        [(0, 1, 0.01), (0, 2, 0.02), (0, 3, 0.06), (1, 1, 0.5)],
        "stock_id int, time_id int, target double",
    )
    rows = {r.stock_id: r for r in stats.target_stats(labels).collect()}
    r = rows[0]
    assert _approx(r.mean, 0.03) and _approx(r.median, 0.02)
    assert _approx(r.std, 0.02645751) and r["count"] == 3 and _approx(r["sum"], 0.09)
    assert rows[1].std is None and rows[1].median == 0.5


@pytest.mark.parametrize("approx", [False, True])
def test_price_stats_level_shape(spark, approx):
    s = stats.book_price_stats(golden_book(spark), approx=approx).where("stock_id = 0 AND time_id = 0").first()
    assert s.bid_price1_min == 98.0 and s.bid_price2_max == 99.0
    if not approx:
        assert s.bid_price1_median == 99.0 and s.ask_price2_median == 103.0


def test_features_count_repeats_once_and_shuffle_snapshots_once(spark):
    # Rows 8 and 9 are made up: they lack the same number of different quotes.
    rows = GOLDEN_ROWS + [(8, 1, 9, 0, None, 51, 48, 52, 10, 10, 10, 10), (8, 1, 9, 0, 51, None, 48, 52, 10, 10, 10, 10)]
    rows += [(9, 1, 9, 4, 50, 51, 48, 52, 10, 20, 10, 10)]
    once, often = golden_book(spark, rows), golden_book(spark, [r for r in rows for _ in range(1 + r[0] % 3)])
    for kind in ({}, {"scope": "bucket"}, {"from_second": 3, "chunk_seconds": 3}):
        assert_same_rows(
            volatility.bucket_features(often.repartition(3), **kind).collect(), volatility.bucket_features(once, **kind).collect()
        )
    plan = volatility.bucket_summaries(often)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # snapshots, then chunks
