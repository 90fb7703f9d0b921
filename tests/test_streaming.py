"""Streams over made-up files arriving in several batches, with a restart in between:
the final tables equal the batch jobs over all rows."""

import os
import shutil
import tempfile
import time
from pathlib import Path

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.golden import GOLDEN_ROWS, golden_book
from tickvol.operators import stats, volatility
from tickvol.operators.cleaning import clean
from tickvol.plans.features import fill_missing, join_requests
from tickvol.plans.models import score
from tickvol.sources.schemas import FEATURE_COLUMNS
from tickvol.streaming import jobs


def _write_batches(spark, df, folder, n):
    for i in range(n):
        df.where(f"seq % {n} = {i}").coalesce(1).write.mode("append").parquet(folder)


def test_naive_forecast_stream_with_restart(spark):
    d = tempfile.mkdtemp(prefix="tickvol-stream-")
    src = f"{d}/in"
    book = golden_book(spark, GOLDEN_ROWS + GOLDEN_ROWS[2:4])
    # First half of the files, then a restart from the checkpoint with the rest.
    _write_batches(spark, book.where("seq < 4"), src, 2)
    jobs.naive_forecast_stream(spark, src, f"{d}/out", f"{d}/ckpt", max_files_per_trigger=1)
    _write_batches(spark, book.where("seq >= 4"), src, 2)
    _write_batches(spark, book.where("seq = 2"), src, 1)
    out = jobs.naive_forecast_stream(spark, src, f"{d}/out", f"{d}/ckpt", max_files_per_trigger=1)
    assert_same_rows(out.collect(), volatility.naive_forecast(clean(book)).collect())


def test_feature_stream_late_rows_fix_next_bucket(spark):
    d = tempfile.mkdtemp(prefix="tickvol-stream-")
    src = f"{d}/in"
    book = golden_book(spark)
    _write_batches(spark, book.where("time_id <> 5"), src, 2)
    jobs.stock_features_stream(spark, src, f"{d}/out", f"{d}/ckpt")
    _write_batches(spark, book.where("time_id = 5"), src, 2)
    out = jobs.stock_features_stream(spark, src, f"{d}/out", f"{d}/ckpt", max_files_per_trigger=1)
    assert_same_rows(out.collect(), volatility.bucket_features(clean(book)).collect())


def test_trade_stats_stream_drops_replays_across_batches(spark):
    d = tempfile.mkdtemp(prefix="tickvol-stream-")
    src = f"{d}/in"
    # Made-up prints of one bucket, some without an order count.
    rows = [(0, 1, s, 1.0 + s / 100, 10 * s + 1, None if s % 3 == 0 else s, s) for s in range(12)]
    trades = spark.createDataFrame(rows, jobs.TRADE_SCHEMA)
    _write_batches(spark, trades, src, 3)
    _write_batches(spark, trades.where("seq < 5"), src, 1)
    out = jobs.trade_stats_stream(spark, src, f"{d}/out", f"{d}/ckpt", max_files_per_trigger=2)
    assert_same_rows(out.collect(), stats.trade_stats(clean(trades)).collect())


def test_request_scoring_follows_model_and_requests(spark):
    d = tempfile.mkdtemp(prefix="tickvol-stream-")
    book = golden_book(spark)
    feats = fill_missing(volatility.bucket_features(clean(book)))
    # Made-up labels: the second model's are ten times those of the first.
    for name, target in (("one", "time_id"), ("two", "10 * time_id + 1")):
        assembler, tree = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"), DecisionTreeRegressor(labelCol="target")
        Pipeline(stages=[assembler, tree]).fit(feats.withColumn("target", F.expr(target))).save(f"{d}/{name}")

    def run(model, requests):
        asked = spark.createDataFrame([(f"{s}-{t}", s, t) for s, t in requests], "row_id string, stock_id int, time_id int")
        out = jobs.request_scoring_stream(spark, f"{d}/in", asked, f"{d}/{model}", f"{d}/out", f"{d}/ckpt")
        expected = score(PipelineModel.load(f"{d}/{model}"), join_requests(asked, volatility.bucket_features(clean(seen))))
        assert_same_rows(out.collect(), expected.collect())

    seen = book.where("seq < 4")
    _write_batches(spark, seen, f"{d}/in", 2)
    run("one", [(0, 0), (0, 5), (7, 2000)])
    run("two", [(0, 0), (0, 5), (1, 5), (7, 2000)])  # no new snapshots
    run("two", [(0, 5), (1, 5)])
    _write_batches(spark, book.where("seq >= 4"), f"{d}/in", 1)
    seen = book
    run("two", [(0, 5), (1, 5)])


def test_ingest_stream_equals_batch_intake(spark):
    d = tempfile.mkdtemp(prefix="tickvol-stream-")
    book = golden_book(spark, GOLDEN_ROWS + GOLDEN_ROWS[:2])
    # A made-up snapshot on a second outside the bucket.
    bad = spark.createDataFrame([(0, 0, 650, 1.0, 1.0, 1.0, 1.0, 1, 1, 1, 1, 99)], jobs.BOOK_SCHEMA)
    _write_batches(spark, book.unionByName(bad), f"{d}/train", 2)
    jobs.ingest_book_stream(spark, {"train": f"{d}/train"}, f"{d}/out", f"{d}/ckpt")
    _write_batches(spark, book, f"{d}/train", 1)
    out = jobs.ingest_book_stream(spark, {"train": f"{d}/train"}, f"{d}/out", f"{d}/ckpt")
    assert sorted(r.seq for r in out.collect()) == list(range(8))
    rejects = spark.read.parquet(f"{d}/out/rejects/load=*/*").collect()
    assert [(r.seq, r.reason) for r in rejects] == [(99, "second_out_of_range")]


def test_stream_restarts_when_stopped_before_the_batch_was_logged(spark):
    d = tempfile.mkdtemp(prefix="tickvol-stream-")
    book = golden_book(spark)
    _write_batches(spark, book.where("seq < 4"), f"{d}/in", 1)
    jobs.naive_forecast_stream(spark, f"{d}/in", f"{d}/out", f"{d}/ckpt")
    # The same progress without its last commit entry, as after a stop at the wrong moment.
    last = max((p for p in Path(f"{d}/ckpt/commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    shutil.copytree(f"{d}/ckpt", f"{d}/stopped", ignore=lambda at, names: [n for n in names if at.endswith("commits") and last.name in n])
    _write_batches(spark, book.where("seq >= 4"), f"{d}/in", 1)
    out = jobs.naive_forecast_stream(spark, f"{d}/in", f"{d}/out", f"{d}/stopped")
    assert_same_rows(out.collect(), volatility.naive_forecast(clean(book)).collect())


def test_files_that_arrive_late_with_old_dates_are_read(spark):
    d = tempfile.mkdtemp(prefix="tickvol-stream-")
    book = golden_book(spark)
    _write_batches(spark, book.where("seq % 2 = 0"), f"{d}/in", 1)
    jobs.naive_forecast_stream(spark, f"{d}/in", f"{d}/out", f"{d}/ckpt")
    seen = set(Path(f"{d}/in").iterdir())
    _write_batches(spark, book.where("seq % 2 = 1"), f"{d}/in", 1)
    for path in set(Path(f"{d}/in").iterdir()) - seen:
        os.utime(path, (time.time() - 10 * 86400,) * 2)
    out = jobs.naive_forecast_stream(spark, f"{d}/in", f"{d}/out", f"{d}/ckpt")
    assert_same_rows(out.collect(), volatility.naive_forecast(clean(book)).collect())


def test_empty_sources_give_empty_tables(spark):
    d = tempfile.mkdtemp(prefix="tickvol-stream-")
    os.mkdir(f"{d}/in")
    runs = (jobs.naive_forecast_stream, jobs.stock_features_stream, jobs.trade_stats_stream)
    for i, run in enumerate(runs):
        assert run(spark, f"{d}/in", f"{d}/out{i}", f"{d}/ckpt{i}").count() == 0
    assert jobs.ingest_book_stream(spark, {"train": f"{d}/in"}, f"{d}/out", f"{d}/ckpt").count() == 0
