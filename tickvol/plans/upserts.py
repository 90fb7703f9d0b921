"""Stored result tables kept current as data arrives in loads.

Each store keeps its state in the shared folder, in partitions by block of time_ids, so that a
load reads and writes only the blocks it touches. The stored result is readable between loads, a
load that stops midway is simply run again, and a repeated load changes nothing.

* ``NaiveForecastStore`` keeps the position and log price of every received snapshot, all that the
  forecast needs, and, per load, recomputes only the buckets the load touched.
* ``FeatureStore`` keeps one summary row per bucket (stage 1 of the features) and each stock's
  last quotes per block. A load of whole buckets adds summaries; the features (stage 2) are
  rebuilt in its blocks, and in later ones where a quote change starts from a quote that moved.
* ``TrainingSetStore`` merges label loads by bucket, the later load winning, looking up
  features from a stored feature table instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tickvol.functions.prices import row_id, wap_pooled
from tickvol.operators.cleaning import distinct_rows, placeable_rows
from tickvol.operators.returns import log_price
from tickvol.operators.volatility import (
    bucket_summaries,
    features_from_summaries,
    price_volatility,
)
from tickvol.plans.features import join_labels
from tickvol.session import checkpointed
from tickvol.sources.partitions import PART, PartitionedTable
from tickvol.sources.schemas import (
    BOOK_COLUMNS,
    BOOK_SCHEMA,
    FEATURE_COLUMNS,
    QUOTE_CHANGE_COLUMNS,
)

KEYS = ["stock_id", "time_id"]
TIME_BLOCK = 1024
QUOTE_BLOCKS = 256  # blocks whose last quotes are kept together
BUCKET = [StructField(k, IntegerType()) for k in KEYS]
FEATURE_SCHEMA = StructType([*BUCKET, *[StructField(c, DoubleType()) for c in FEATURE_COLUMNS]])


def block_of(time_block: int) -> Column:
    """The partition of a bucket: its block of so many time_ids."""
    return F.floor(F.col("time_id") / F.lit(time_block)).cast("int").alias(PART)


def blocks_in(keys: DataFrame, time_block: int) -> list[int]:
    return [r[0] for r in keys.select(block_of(time_block)).distinct().collect()]


class ReceivedRows:
    """Every placeable row received so far. Rows of a bucket may arrive in any order, late or
    repeated."""

    def __init__(self, spark: SparkSession, base: str, schema: StructType, time_block: int = TIME_BLOCK):
        self.time_block = time_block
        self.log = PartitionedTable(spark, base, schema, KEYS)

    def add(self, load: DataFrame) -> tuple[DataFrame, DataFrame, list[int]]:
        """Store a load; returns all rows of the buckets it touches, repeats included, the keys
        of these buckets and their blocks. Within the blocks, rows are sorted by bucket, so
        that limits on the keys spare reading most others."""
        rows = placeable_rows(load.select(self.log.columns))
        stored, blocks = self.log.append(rows.select("*", block_of(self.time_block)))
        touched = stored.select(*KEYS).distinct()
        ends = stored.agg(*[f(k) for k in KEYS for f in (F.min, F.max)]).first()
        near = F.col("stock_id").between(*ends[:2]) & F.col("time_id").between(*ends[2:])
        return self.log.read(blocks).where(near).join(touched, KEYS, "left_semi"), touched, blocks


class NaiveForecastStore:
    """The naive forecast table, updated per load of snapshots."""

    def __init__(self, spark: SparkSession, base: str, time_block: int = TIME_BLOCK):
        place = [BOOK_SCHEMA[c] for c in (*KEYS, "seconds_in_bucket", "seq")]
        prices = StructType([*place, StructField("lp", DoubleType())])
        self.rows = ReceivedRows(spark, f"{base}/prices", prices, time_block)
        schema = StructType([*BUCKET, StructField("row_id", StringType()), StructField("target", DoubleType())])
        self.table = PartitionedTable(spark, f"{base}/forecast", schema, KEYS)

    def merge(self, load: DataFrame) -> DataFrame:
        prices = load.select(*KEYS, "seconds_in_bucket", "seq", log_price(wap_pooled()).alias("lp"))
        rows, touched, blocks = self.rows.add(prices)
        fresh = price_volatility(distinct_rows(rows)).select(
            *KEYS, row_id().alias("row_id"), F.col("rv").alias("target"), block_of(self.rows.time_block)
        )
        self.table.update(fresh, touched, blocks)
        return self.read()

    def read(self) -> DataFrame:
        return self.table.read().select("row_id", "target")


class FeatureStore:
    """The nine training features, updated per load of whole buckets."""

    def __init__(self, spark: SparkSession, base: str, time_block: int = TIME_BLOCK):
        self.spark = spark
        self.time_block = time_block
        summary = bucket_summaries(spark.createDataFrame([], BOOK_SCHEMA), "stock").schema
        self.summaries = PartitionedTable(spark, f"{base}/summaries", summary, KEYS)
        self.last = [f"last_{c}" for c in QUOTE_CHANGE_COLUMNS]
        quotes = [StructField("stock_id", IntegerType()), StructField("block", IntegerType()), *[summary[c] for c in self.last]]
        self.quotes = PartitionedTable(spark, f"{base}/last_quotes", StructType(quotes), ["stock_id"])
        self.table = PartitionedTable(spark, f"{base}/features", FEATURE_SCHEMA, KEYS)

    def merge(self, load: DataFrame) -> list[int]:
        """Merge a load of whole buckets; returns the blocks whose features were written anew."""
        # Used for its rows and for its keys: the checkpoint has the snapshots read once.
        fresh = checkpointed(self.spark, bucket_summaries(placeable_rows(load.select(*BOOK_COLUMNS)), "stock"))
        blocks = blocks_in(fresh, self.time_block)
        if not blocks:
            return []
        self.summaries.update(fresh.select("*", block_of(self.time_block)), fresh.select(*KEYS), blocks)
        before = self._carried()
        self._store_quotes(blocks)
        moved = self._carried().subtract(before).select("block").distinct().collect()
        changed = sorted({*blocks, *(r[0] for r in moved)})
        self.table.replace(self._features(changed).select("*", block_of(self.time_block)), changed)
        return changed

    def _store_quotes(self, blocks: list[int]) -> None:
        """The last known quotes of each stock in each of the ``blocks``."""
        block = block_of(self.time_block).alias("block")
        known = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("time_id"))).alias(c) for c in self.last]
        quotes = self.summaries.read(blocks).groupBy("stock_id", block).agg(*known)
        quotes = quotes.withColumn(PART, F.floor(F.col("block") / QUOTE_BLOCKS).cast("int"))
        self.quotes.update(quotes, quotes.select("stock_id", "block"), sorted({b // QUOTE_BLOCKS for b in blocks}))

    def _carried(self) -> DataFrame:
        """The quotes that each stock brings into a block from earlier ones."""
        earlier = Window.partitionBy("stock_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        return self.quotes.read().select(
            "stock_id", "block", *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in self.last]
        )

    def _features(self, blocks: list[int]) -> DataFrame:
        carried = self._carried().withColumnsRenamed({c: f"carried_{c}" for c in self.last})
        rows = self.summaries.read(blocks).select("*", block_of(self.time_block).alias("block"))
        earlier = Window.partitionBy("stock_id", "block").orderBy("time_id").rowsBetween(Window.unboundedPreceding, -1)
        previous = [
            F.coalesce(F.last(c, ignorenulls=True).over(earlier), F.col(f"carried_{c}")).alias(c.replace("last", "prev"))
            for c in self.last
        ]
        return features_from_summaries(rows.join(carried, ["stock_id", "block"], "left").select("*", *previous))

    def read(self, blocks: list[int] | None = None) -> DataFrame:
        return self.table.read(blocks)


class TrainingSetStore:
    """The training set, updated per load of labels."""

    def __init__(self, spark: SparkSession, base: str, time_block: int = TIME_BLOCK):
        self.time_block = time_block
        schema = StructType([*BUCKET, StructField("target", DoubleType()), *FEATURE_SCHEMA[2:]])
        self.table = PartitionedTable(spark, f"{base}/training_set", schema, KEYS)

    def merge(self, load: DataFrame, features: DataFrame) -> DataFrame:
        labels = load.where(
            F.col("stock_id").isNotNull() & F.col("time_id").isNotNull() & F.col("target").isNotNull()
        ).select(*KEYS, "target").distinct()
        fresh = join_labels(labels, features).select("*", block_of(self.time_block))
        self.table.update(fresh, labels.select(*KEYS), blocks_in(labels, self.time_block))
        return self.read()

    def read(self) -> DataFrame:
        return self.table.read()
