"""Structured Streaming jobs over files of snapshots or prints.

Sources are folders (or single files) of Parquet read with the fixed schemas; new files are
picked up as they land. Every job keeps its progress in a checkpoint folder, so a stopped
stream restarts where it left off without losing or repeating rows.

* ``ingest_book_stream`` appends the rows of each micro-batch that aren't stored yet;
  unplaceable rows go to a quarantine table.
* The other jobs append each micro-batch to a log of received rows, recompute the buckets it
  touches from that log with the batch functions, and merge them into the result table. The
  merge replaces whole keys and repeated rows count once.

No job holds rows in stream state, and all tables are partitioned by block of time_ids: a
micro-batch reads and writes only the blocks it touches. Running one again after a failure gives
the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickvol.operators.cleaning import clean, is_placeable, reject_reason
from tickvol.operators.stats import trade_stats
from tickvol.plans.features import join_requests
from tickvol.plans.models import score
from tickvol.plans.upserts import (
    TIME_BLOCK,
    FeatureStore,
    NaiveForecastStore,
    ReceivedRows,
    block_of,
    blocks_in,
)
from tickvol.sources.partitions import PART, PartitionedTable
from tickvol.sources.schemas import BOOK_COLUMNS, BOOK_SCHEMA, TRADE_SCHEMA

KEYS = ["stock_id", "time_id"]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, and a single file as a
    glob that matches exactly that file (the source needs a folder or a pattern)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def file_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    # By default a file a week older than the newest one read would be passed over.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def _run(writer, available_now: bool):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_book_stream(
    spark: SparkSession,
    sources: dict[str, str],
    base: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Continuous intake of book files per split into ``<base>/snapshots`` and
    ``<base>/rejects``. Returns the snapshot table as stored."""
    parts = [
        file_stream(spark, path, BOOK_SCHEMA, max_files_per_trigger).select(
            F.lit(split).alias("split"), *BOOK_COLUMNS
        )
        for split, path in sources.items()
    ]
    schema = StructType([StructField("split", StringType()), *BOOK_SCHEMA])
    snapshots = PartitionedTable(spark, f"{base}/snapshots", schema, ["split", *KEYS])
    reasons = StructType([StructField("reason", StringType()), *schema])
    rejects = PartitionedTable(spark, f"{base}/rejects", reasons, ["split", "seq"])

    def store(batch: DataFrame) -> None:
        batch = batch.persist()  # read for its blocks, its rows and its rejects
        valid = batch.where(is_placeable()).select("*", block_of(TIME_BLOCK))
        _append_new(snapshots, valid, blocks_in(valid, TIME_BLOCK))
        odd = batch.where(~is_placeable()).select(reject_reason().alias("reason"), "*", F.lit(0).alias(PART))
        _append_new(rejects, odd, [0])
        batch.unpersist()

    q = _each_batch(reduce(DataFrame.unionByName, parts), checkpoint, store, available_now)
    return snapshots.read() if available_now else q


def _append_new(table: PartitionedTable, rows: DataFrame, blocks: list[int]) -> None:
    """Append the ``rows`` of the ``blocks`` whose (``split``, ``seq``) isn't stored there. Repeats
    within ``rows`` have all columns alike, so they are removed once the rows are in the table's
    order: whole rows are shuffled once."""
    key = ["split", "seq"]
    if set(table.parts()) & set(blocks):
        rows = rows.join(table.read(blocks).select(*key), key, "left_anti")
    table.append(rows, key)


def _each_batch(
    rows: DataFrame, checkpoint: str, handle: Callable[[DataFrame], object], available_now: bool
):
    """Run ``handle(batch)`` for every micro-batch."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: handle(batch)
    )
    return _run(writer, available_now)


def naive_forecast_stream(
    spark: SparkSession,
    source: str,
    base: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The naive forecast per bucket, kept current in a ``NaiveForecastStore`` at ``base``."""
    store = NaiveForecastStore(spark, base)
    rows = file_stream(spark, source, BOOK_SCHEMA, max_files_per_trigger)
    q = _each_batch(rows, checkpoint, store.merge, available_now)
    return store.read() if available_now else q


def stock_features_stream(
    spark: SparkSession,
    source: str,
    base: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The nine bucket features, kept current in a ``FeatureStore`` at ``base``."""
    received = ReceivedRows(spark, f"{base}/rows", BOOK_SCHEMA)
    store = FeatureStore(spark, base)
    rows = file_stream(spark, source, BOOK_SCHEMA, max_files_per_trigger)
    q = _each_batch(rows, checkpoint, lambda b: store.merge(received.add(b)[0]), available_now)
    return store.read() if available_now else q


def trade_stats_stream(
    spark: SparkSession,
    source: str,
    base: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The fourteen per-bucket trade statistics, kept current in ``<base>/trade_stats``."""
    received = ReceivedRows(spark, f"{base}/rows", TRADE_SCHEMA)
    schema = trade_stats(spark.createDataFrame([], TRADE_SCHEMA)).schema
    table = PartitionedTable(spark, f"{base}/trade_stats", schema, KEYS)

    def merge(batch: DataFrame) -> None:
        prints, touched, blocks = received.add(batch)
        table.update(trade_stats(clean(prints)).select("*", block_of(TIME_BLOCK)), touched, blocks)

    rows = file_stream(spark, source, TRADE_SCHEMA, max_files_per_trigger)
    q = _each_batch(rows, checkpoint, merge, available_now)
    return table.read() if available_now else q


def request_scoring_stream(
    spark: SparkSession,
    source: str,
    requests: DataFrame,
    model_dir: str,
    base: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Predictions for every request, kept current in ``<base>/predictions``. ``requests`` holds
    distinct ``(row_id, stock_id, time_id)``.

    With another model or other requests than last time, all are scored anew from the stored
    features before the stream goes on. Each micro-batch then scores the requests in the blocks
    whose features it changes.
    """
    model = PipelineModel.load(model_dir)
    received = ReceivedRows(spark, f"{base}/rows", BOOK_SCHEMA)
    store = FeatureStore(spark, f"{base}/features")
    schema = StructType([StructField("row_id", StringType()), StructField("target", DoubleType())])
    table = PartitionedTable(spark, f"{base}/predictions", schema, ["row_id"])
    asked = requests.select("*", block_of(TIME_BLOCK))

    def score_blocks(blocks: list[int], about: dict | None = None) -> None:
        due = asked.where(F.col(PART).isin(blocks))
        scored = score(model, join_requests(due, store.read(blocks)), "time_id")
        table.replace(scored.select("row_id", "target", block_of(TIME_BLOCK)), blocks, about)

    content = requests.agg(F.count("*"), F.sum(F.xxhash64(*requests.columns).cast("decimal(20,0)"))).first()
    about = {"model": model_dir, "requests": [str(x) for x in content]}
    if table.about() != about:
        score_blocks(sorted({*blocks_in(requests, TIME_BLOCK), *table.parts()}), about)

    rows = file_stream(spark, source, BOOK_SCHEMA, max_files_per_trigger)
    q = _each_batch(rows, checkpoint, lambda b: score_blocks(store.merge(received.add(b)[0])), available_now)
    return table.read() if available_now else q


def _run_dir(spark: SparkSession, name: str, root: str) -> str:
    """Folder of a job's progress and results, the same for every session over ``root``."""
    import hashlib

    from tickvol.session import shared_dir

    tag = hashlib.sha1(root.encode()).hexdigest()[:16]
    return shared_dir(spark, "streams", name, tag)


def ingest_book_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Stream both book tables under ``root`` through the validated intake."""
    from tickvol.sources.tables import table_path

    d = _run_dir(spark, "ingest_book", root)
    sources = {s: table_path(root, f"book_{s}") for s in ("train", "test")}
    return ingest_book_stream(spark, sources, f"{d}/out", f"{d}/checkpoint")


def naive_forecast_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Stream the training book under ``root`` into the naive forecast table."""
    from tickvol.sources.tables import table_path

    d = _run_dir(spark, "naive_forecast", root)
    return naive_forecast_stream(spark, table_path(root, "book_train"), f"{d}/out", f"{d}/checkpoint")


def stock_features_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Stream the training book under ``root`` into the feature table."""
    from tickvol.sources.tables import table_path

    d = _run_dir(spark, "stock_features", root)
    return stock_features_stream(spark, table_path(root, "book_train"), f"{d}/out", f"{d}/checkpoint")


def trade_stats_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Stream the training prints under ``root`` into the trade statistics table."""
    from tickvol.sources.tables import table_path

    d = _run_dir(spark, "trade_stats", root)
    return trade_stats_stream(spark, table_path(root, "trade_train"), f"{d}/out", f"{d}/checkpoint")


def streaming_request_scoring(spark: SparkSession, root: str, model_dir: str) -> DataFrame:
    """Stream the test book under ``root`` and score every request with a saved model."""
    from tickvol.sources.tables import read_table, table_path

    d = _run_dir(spark, "request_scoring", root)
    requests = read_table(spark, root, "test_requests").select("row_id", *KEYS).distinct()
    return request_scoring_stream(
        spark, table_path(root, "book_test"), requests, model_dir, f"{d}/out", f"{d}/checkpoint"
    )
