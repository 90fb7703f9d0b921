"""The sketch-based statistics: exact columns equal the exact jobs, and every approximate
median or quantile meets its rank guarantee over the group's values."""

import pytest

from tests.conftest import assert_same_rows
from tickvol.plans import reports
from tickvol.plans.common import clean_book, clean_trades, labels
from tickvol.operators.volatility import bucket_volatility


def _rank_ok(values, v, p, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return below >= (p - slack) * n - 1e-9 and above >= (1 - p - slack) * n - 1e-9


def _check(approx, exact, source, by, pairs):
    exact_cols = [c for c in exact.columns if not c.startswith("median") and not c.endswith("_median") and c != "median"]
    assert_same_rows(approx.select(*exact_cols).collect(), exact.select(*exact_cols).collect())
    groups = {}
    for r in source.collect():
        groups.setdefault(tuple(r[k] for k in by), []).append(r)
    for r in approx.collect():
        rows = groups[tuple(r[k] for k in by)]
        for out, col in pairs:
            vals = [x[col] for x in rows if x[col] is not None]
            if not vals:
                assert r[out] is None
            else:
                assert _rank_ok(vals, r[out], 0.5), (out, r[out])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_book_price_stats_approx(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    pairs = [(f"{s}_price{l}_median", f"{s}_price{l}") for s in ("bid", "ask") for l in (1, 2)]
    _check(reports.book_price_stats_approx(spark, root), reports.book_price_stats(spark, root),
           clean_book(spark, root), ["stock_id", "time_id"], pairs)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trade_stats_approx(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    pairs = [("median_sec_in_bucket", "seconds_in_bucket"), ("median_price", "price"),
             ("median_size", "size"), ("median_order", "order_count")]
    _check(reports.trade_stats_approx(spark, root), reports.trade_stats(spark, root),
           clean_trades(spark, root), ["stock_id", "time_id"], pairs)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_target_stats_approx(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    _check(reports.target_stats_approx(spark, root), reports.target_stats(spark, root),
           labels(spark, root), ["stock_id"], [("median", "target")])


def test_volatility_deciles_meet_rank_bound(spark, data_dir):
    root = f"{data_dir}/odd"
    rv = bucket_volatility(clean_book(spark, root)).collect()
    by_stock = {}
    for r in rv:
        by_stock.setdefault(r.stock_id, []).append(r.rv)
    rows = reports.stock_volatility_quantiles_approx(spark, root).collect()
    assert len(rows) == 9 * len(by_stock)
    for r in rows:
        vals = by_stock[r.stock_id]
        assert r.n_buckets == len(vals)
        assert _rank_ok(vals, r.q, r.p), (r.stock_id, r.p, r.q)
    assert {round(r.p, 10) for r in rows} == {round(0.1 * i, 10) for i in range(1, 10)}
