"""Stored tables: versioned commits, reuse by fingerprint, ingestion reruns, CSV round trips
and the upsert stores."""

import os
import tempfile

import pyspark.sql.functions as F

from tests.conftest import assert_same_rows
from tests.golden import GOLDEN_ROWS, golden_book
from tickvol.operators import volatility
from tickvol.operators.cleaning import clean
from tickvol.plans import features, models
from tickvol.plans.upserts import FeatureStore, NaiveForecastStore, ReceivedRows, TrainingSetStore
from tickvol.sources import ingest
from tickvol.sources.partitions import FAN, PartitionedTable
from tickvol.sources.reuse import reuse_or_build
from tickvol.sources.schemas import BOOK_SCHEMA
from tickvol.sources.storage import VersionedTable
from tickvol.sources.tables import read_parquet, with_stock_id


def fresh_dir():
    return tempfile.mkdtemp(prefix="tickvol-test-")


def test_uncommitted_version_is_never_read(spark):
    base = fresh_dir()
    t = VersionedTable(spark, base)
    assert t.read() is None
    t.commit(spark.range(3), {"k": 1})
    # A stopped run leaves a folder without the commit marker.
    spark.range(10).write.parquet(f"{base}/versions/00000002")
    assert t.current_version() == 1 and t.read().count() == 3
    assert t.commit(spark.range(5), {"k": 2}) == 3
    assert t.read().count() == 5 and t.metadata() == {"k": 2}


def test_reuse_only_with_same_inputs_and_parameters(spark, data_dir):
    base = fresh_dir()
    src = f"{data_dir}/sf0.001/train_targets.parquet"
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(src).groupBy("stock_id").count()

    a, reused = reuse_or_build(spark, base, [src], {"p": 1}, build)
    assert not reused
    b, reused = reuse_or_build(spark, base, [src], {"p": 1}, build)
    assert reused and len(calls) == 1
    assert_same_rows(a.collect(), b.collect())
    _, reused = reuse_or_build(spark, base, [src], {"p": 2}, build)
    assert not reused and len(calls) == 2
    _, reused = reuse_or_build(spark, base, [src], {"p": 2}, build, refresh=True)
    assert not reused and len(calls) == 3


def test_reused_rows_are_those_that_were_checked(spark, data_dir, monkeypatch):
    base, src = fresh_dir(), f"{data_dir}/sf0.001/train_targets.parquet"
    reuse_or_build(spark, base, [src], {}, lambda: spark.range(3))
    checked = VersionedTable.metadata

    def publish_after(self, version=None):
        found = checked(self, version)
        VersionedTable(spark, base).commit(spark.range(9))  # someone else refreshes the table
        return found

    monkeypatch.setattr(VersionedTable, "metadata", publish_after)
    table, reused = reuse_or_build(spark, base, [src], {}, lambda: spark.range(3))
    assert reused and table.count() == 3


def test_feature_table_reuse_same_rows_reused_or_rebuilt(spark, data_dir):
    base = fresh_dir()
    root = f"{data_dir}/sf0.001"
    a = features.feature_table_reuse(spark, root, base=base).collect()
    b = features.feature_table_reuse(spark, root, base=base).collect()
    c = features.feature_table_reuse(spark, root, base=base, refresh=True).collect()
    assert_same_rows(a, b)
    assert_same_rows(a, c)
    assert VersionedTable(spark, base).current_version() == 2


def test_ingest_rerun_leaves_same_content(spark, data_dir):
    root = f"{data_dir}/odd"
    base, rej = fresh_dir(), fresh_dir()
    first = ingest.ingest_book(spark, root, base, rej).collect()
    again = ingest.ingest_book(spark, root, base, rej).collect()
    assert_same_rows(first, again)
    keys = [(r.split, r.seq) for r in first]
    assert len(keys) == len(set(keys))
    rejects = ingest.book_rejects(spark, root, rej).collect()
    raw = ingest.both_splits(spark, root, "book").distinct().count()
    assert len(first) + len(rejects) == raw
    assert os.path.isdir(f"{base}/versions/00000002/split=train")


def test_single_file_of_a_partitioned_layout_keeps_stock_id(spark):
    base = fresh_dir()
    golden_book(spark).write.partitionBy("stock_id").parquet(f"{base}/book_train.parquet")
    part = f"{base}/book_train.parquet/stock_id=1"
    one_file = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
    df = read_parquet(spark, f"{part}/{one_file}", "book_train", base_path=f"{base}/book_train.parquet")
    assert dict(df.dtypes)["stock_id"] == "int"
    assert {r.stock_id for r in df.collect()} == {1}


def test_predictions_csv_round_trip_and_replace(spark):
    base = fresh_dir() + "/preds"
    # Made-up predictions with awkward doubles.
    rows = [("0-1", 0.1 + 0.2), ("1-2", 1e-17), ("2-3", 123456.789012345)]
    df = spark.createDataFrame(rows, "row_id string, target double")
    models.write_predictions_csv(df.limit(1), base)
    path = models.write_predictions_csv(df, base, single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "row_id,target"
    # The second write replaces the first for readers.
    back = models.read_predictions_csv(spark, base).collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_naive_store_matches_batch_after_split_and_repeated_loads(spark):
    store = NaiveForecastStore(spark, fresh_dir())
    book = golden_book(spark)
    loads = [book.where("seq % 2 = 0"), book.where("seq % 2 = 1"), book.where("seq % 2 = 1")]
    for load in loads:
        out = store.merge(load)
    assert_same_rows(out.collect(), volatility.naive_forecast(clean(book)).collect())


def test_feature_store_corrects_next_bucket(spark):
    store = FeatureStore(spark, fresh_dir())
    book = golden_book(spark)
    store.merge(book.where("time_id <> 5"))
    store.merge(book.where("time_id = 5"))
    assert_same_rows(store.read().collect(), volatility.bucket_features(clean(book)).collect())


def test_training_store_later_load_wins(spark):
    feats = volatility.bucket_features(golden_book(spark))
    store = TrainingSetStore(spark, fresh_dir())
    schema = "stock_id int, time_id int, target double"
    # Made-up label loads; the second changes one label and adds a bucket without book rows.
    store.merge(spark.createDataFrame([(0, 0, 0.1), (0, 5, 0.2)], schema), feats)
    store.merge(spark.createDataFrame([(0, 5, 0.3), (9, 9, 0.0)], schema), feats)
    out = store.merge(spark.createDataFrame([(0, 5, 0.3)], schema), feats)
    rows = {(r.stock_id, r.time_id): r for r in out.collect()}
    assert set(rows) == {(0, 0), (0, 5), (9, 9)}
    assert rows[(0, 5)].target == 0.3 and rows[(9, 9)].log_return1 is None
    assert rows[(0, 0)].log_return1 is not None


def test_rejects_reason_null_key_wins(spark):
    # Made-up unplaceable snapshots.
    rows = [
        (None, 1, 700, 1.0, 1.0, 1.0, 1.0, 1, 1, 1, 1, 1),
        (1, 1, 700, 1.0, 1.0, 1.0, 1.0, 1, 1, 1, 1, 2),
        (1, 1, None, 1.0, 1.0, 1.0, 1.0, 1, 1, 1, 1, 3),
    ]
    raw = spark.createDataFrame(rows, BOOK_SCHEMA).withColumn("split", F.lit("train"))
    got = {r.seq: r.reason for r in ingest.snapshot_rejects(raw).collect()}
    assert got == {1: "null_key", 2: "second_out_of_range", 3: "null_key"}
    assert len(GOLDEN_ROWS) == 8


def test_csv_labels_bind_by_name(spark):
    from tickvol.sources.tables import read_csv

    folder = fresh_dir()
    with open(f"{folder}/train.csv", "w") as fh:
        # A made-up label file with its columns in another order.
        fh.write("target,time_id,stock_id\n0.25,7,3\n0.5,8,3\n")
    df = read_csv(spark, f"{folder}/train.csv", "train_targets")
    assert df.dtypes == [("stock_id", "int"), ("time_id", "int"), ("target", "double")]
    assert sorted(map(tuple, df.collect())) == [(3, 7, 0.25), (3, 8, 0.5)]


def test_constant_stock_id_for_unpartitioned_rows(spark):
    # Made-up rows of one stock read without a stock_id column.
    df = spark.createDataFrame([(5, 1, 1.0)], "time_id int, seconds_in_bucket int, price double")
    out = with_stock_id(df, 3)
    assert dict(out.dtypes)["stock_id"] == "int" and out.first().stock_id == 3


def test_csv_files_with_other_orders_and_bad_lines(spark):
    from tickvol.sources.tables import read_table

    folder = fresh_dir()
    # Made-up files: two column orders, a bad number, a missing field and a surplus one.
    os.mkdir(f"{folder}/train_targets.csv")
    with open(f"{folder}/train_targets.csv/a.csv", "w") as fh:
        fh.write("target,time_id,stock_id\n0.1,7,3\nhigh,8,3\n\n0.0,9,3\n")
    with open(f"{folder}/train_targets.csv/b.csv", "w") as fh:
        fh.write("stock_id,time_id,target\n4,7,0.30000000000000004\n4,7,0.30000000000000004\n4,8\n4,9,1,2\n")
    with open(f"{folder}/test_requests.csv", "w") as fh:
        fh.write("row_id,stock_id,time_id\n1-2,1,2\n1-3,1,\n")
    out = ingest.labels_and_requests_csv(spark, folder, f"{folder}/rejects")
    assert sorted(map(tuple, out.collect()), key=str) == [
        ("test", 1, 2, None, "1-2"),
        ("train", 3, 7, 0.1, None),
        ("train", 3, 9, 0.0, None),
        ("train", 4, 7, 0.30000000000000004, None),
    ]
    rejects = VersionedTable(spark, f"{folder}/rejects").read()
    assert {r.line for r in rejects.collect()} == {"high,8,3", "4,8", "4,9,1,2", "1-3,1,"}
    # Jobs take the files in place of the tables.
    assert read_table(spark, folder, "train_targets").count() == 4


def data_files(base):
    return {os.path.join(d, f) for d, _, names in os.walk(base) for f in names if f.endswith(".parquet")}


def test_received_rows_stay_in_few_files(spark):
    received = ReceivedRows(spark, fresh_dir(), BOOK_SCHEMA, time_block=4)
    book = golden_book(spark).repartition(8)
    for n in range(1, FAN + 2):
        rows, touched, blocks = received.add(book)
        assert blocks == [0, 1, 2]
        assert rows.count() == book.count() * (n if n <= FAN else 2)
    assert touched.count() == book.select("stock_id", "time_id").distinct().count()
    held = received.log._state()["parts"]
    assert {p: [size for _, size in loads] for p, loads in held.items()} == {p: [1, 0] for p in "012"}


def test_a_load_leaves_other_blocks_untouched(spark):
    book, base = golden_book(spark), fresh_dir()
    naive, feats = NaiveForecastStore(spark, f"{base}/naive", time_block=4), FeatureStore(spark, f"{base}/feats", time_block=4)
    naive.merge(book)
    feats.merge(book)

    def held(table):
        return {p: loads for p, loads in table._state()["parts"].items()}

    tables = [naive.rows.log, naive.table, feats.summaries, feats.table]
    before = [held(t) for t in tables]
    late = book.where("time_id = 11")  # in the last block, so no other reads from it
    naive.merge(late)
    assert feats.merge(late) == [2]
    for old, table in zip(before, tables, strict=True):
        new = held(table)
        assert all(old[p] == new[p] for p in "01")
        assert table is naive.table or old["2"] != new["2"]  # a single snapshot has no forecast
    assert_same_rows(naive.read().collect(), volatility.naive_forecast(clean(book)).collect())


def test_a_moved_quote_reaches_the_next_block_that_uses_it(spark):
    book, store = golden_book(spark), FeatureStore(spark, fresh_dir(), time_block=4)
    later = book.where("stock_id = 0 and time_id = 11").withColumns({"time_id": F.lit(30), "seq": F.col("seq") + 100})
    book = book.unionByName(later)
    assert store.merge(book.where("time_id != 5")) == [0, 2, 7]
    assert store.merge(book.where("time_id = 5")) == [1, 2]
    assert_same_rows(store.read().collect(), volatility.bucket_features(clean(book)).collect())


def test_partitioned_table_finds_its_latest_commit_and_frees_what_it_replaced(spark):
    base = fresh_dir()
    table = PartitionedTable(spark, base, spark.range(1).schema, ["id"], keep=2)
    rows = [spark.range(n).withColumn("_part", F.lit(n % 2)) for n in range(1, 8)]
    for n, part in enumerate(rows, 1):
        table.replace(part, [n % 2], {"n": n})
    other = PartitionedTable(spark, base, spark.range(1).schema, ["id"])
    assert other.latest() == 7 and other.about() == {"n": 7} and other.parts() == [0, 1]
    assert other.read([0]).count() == 6 and other.read().count() == 13 and other.read([5]).count() == 0
    assert len({f.split("load=")[1][:32] for f in data_files(base)}) == 4
    # A stopped load leaves a folder that no commit names.
    rows[0].write.partitionBy("_part").parquet(f"{base}/load=stopped")
    assert other.read().count() == 13


def test_old_versions_are_freed_but_not_those_of_others(spark):
    base = fresh_dir()
    VersionedTable(spark, base).commit(spark.range(1))
    table = VersionedTable(spark, base, keep=2)
    for n in range(2, 6):
        table.commit(spark.range(n))
    assert sorted(os.listdir(f"{base}/versions")) == ["00000001", "00000004", "00000005"]
    assert table.read().count() == 5


def test_forecast_store_keeps_prices_not_whole_snapshots(spark):
    store = NaiveForecastStore(spark, fresh_dir())
    assert store.rows.log.columns == ["stock_id", "time_id", "seconds_in_bucket", "seq", "lp"]


def test_repeats_within_a_load_are_stored_once(spark):
    rows = spark.createDataFrame([(i % 50, i % 3, i % 3) for i in range(300)], "seq int, stock int, _part int")
    table = PartitionedTable(spark, fresh_dir(), rows.drop("_part").schema, ["stock"])
    table.append(rows, ["seq"])
    assert sorted(map(tuple, table.read().collect())) == sorted({(i % 50, i % 3) for i in range(300)})
