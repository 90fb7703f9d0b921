"""Physical plans: shuffles, pushed filters and where windows are partitioned."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tickvol.operators.cleaning import rejected_rows
from tickvol.plans import features, forecasts, reports
from tickvol.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _exchanges(text: str) -> list[str]:
    return re.findall(r"Arguments: (hashpartitioning\([^\n]*|rangepartitioning\([^\n]*|SinglePartition[^\n]*)", text)


def test_naive_forecast_moves_snapshots_twice_and_chunks_once(spark, data_dir):
    text = plan(forecasts.naive_forecast(spark, f"{data_dir}/sf0.001")).split("== Initial Plan ==")[-1]
    ex = _exchanges(text)
    # Replays are removed after a map-side partial aggregate; snapshots are then grouped by
    # bucket chunk; only the chunk table is grouped by bucket.
    assert len(ex) == 3, ex
    assert re.match(r"hashpartitioning\(stock_id#\d+, time_id#\d+, _chunk#\d+", ex[1]), ex
    assert re.match(r"hashpartitioning\(stock_id#\d+, time_id#\d+, \d+\)", ex[2]), ex


@pytest.mark.parametrize(
    "job",
    [
        features.stock_features,
        features.stock_features_bucket_scope,
        reports.stock_volatility_summary,
    ],
)
def test_no_python_and_no_stock_wide_snapshot_window(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    for args in re.findall(r"\(\d+\) Window\n.*?Arguments: ([^\n]*)", text, flags=re.S):
        spec = re.search(r"windowspecdefinition\(([^)]*)", args).group(1)
        # A window over one stock's history may only order whole blocks or buckets,
        # never snapshots.
        if "seconds_in_bucket" in spec:
            assert "time_id#" in spec.split("seconds_in_bucket")[0], spec


def test_features_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(reports.trade_stats(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<stock_id:int,time_id:int,seconds_in_bucket:int,price:double,size:bigint,order_count:bigint,seq:bigint>" in text


def _feature_summaries(spark, root):
    # stock_features checkpoints these summaries, so their windows run in that job.
    from tickvol.operators.volatility import bucket_summaries
    from tickvol.plans.common import clean_book

    return bucket_summaries(clean_book(spark, root))


@pytest.mark.parametrize(
    "job", [_feature_summaries, forecasts.naive_forecast]
)
def test_snapshot_windows_are_partitioned_by_chunk(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001")).split("== Initial Plan ==")[-1]
    specs = [
        re.search(r"windowspecdefinition\(([^)]*)", args).group(1)
        for args in re.findall(r"\(\d+\) Window\n.*?Arguments: ([^\n]*)", text, flags=re.S)
    ]
    # Windows ordered by seconds run over snapshots; each must be confined to a chunk.
    snapshot_windows = [s for s in specs if "seconds_in_bucket" in s]
    assert snapshot_windows
    assert all("_chunk#" in s.split("seconds_in_bucket")[0] for s in snapshot_windows), snapshot_windows


def _scans(text: str, table: str) -> int:
    return len(re.findall(rf"\(\d+\) Scan parquet[^(]*?Location: [^\n]*{table}", text, flags=re.S))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (forecasts.naive_forecast, 5),
        (forecasts.blended_forecast, 6),
        (reports.book_price_stats, 8),
    ],
)
def test_first_exchange_carries_only_needed_columns(spark, data_dir, job, columns):
    text = plan(job(spark, f"{data_dir}/sf0.001")).split("== Initial Plan ==")[-1]
    widths = re.findall(r"\(\d+\) Exchange\nInput \[(\d+)\]", text)
    assert int(widths[0]) == columns, widths


def test_trades_are_read_once(spark, data_dir):
    text = plan(forecasts.trade_volatility(spark, f"{data_dir}/sf0.001"))
    assert _scans(text, "trade_train") == 1


def test_reject_filter_reaches_the_scan(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/sf0.001", "book_train")
    pushed = re.search(r"PushedFilters: \[([^\n]*)", plan(rejected_rows(raw))).group(1)
    assert "LessThan(seconds_in_bucket,0)" in pushed and "IsNull(stock_id)" in pushed
