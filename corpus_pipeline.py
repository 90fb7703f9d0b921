"""From raw documents to a training mix, in stages that each work on what the last one kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.llm.common import new_folder, text_of
from tickvol.llm.contamination import contaminated
from tickvol.llm.exact_dedup import rows_to_keep
from tickvol.llm.language import fit_languages, language_of
from tickvol.llm.mixing import mix_sources
from tickvol.llm.simhash import near_copies


NUMBERED = "corpus_row_number"  # key in the metadata of the column that numbers the stored rows


def _row_column(docs: DataFrame) -> str | None:
    """Name of the column that tells apart rows with equal ids, if the rows are numbered."""
    return next((f.name for f in docs.schema if NUMBERED in f.metadata), None)


def _with_numbers(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, under a name that no other column has."""
    name, taken = "_row", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return docs.select("*", F.monotonically_increasing_id().alias(name, metadata={NUMBERED: True}))


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Numbered rows and the name of their numbers. The first stage stores these with the rows;
    other tables are stored here, since numbers hold only for rows that are not computed anew."""
    if not _row_column(docs):
        folder = new_folder(docs.sparkSession, "numbered-rows")
        _with_numbers(docs).write.parquet(folder)
        docs = docs.sparkSession.read.parquet(folder)
    return docs, _row_column(docs)


def _without(docs: DataFrame, rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows``, with the columns of ``docs``, less those whose numbers are in ``dropped``. These are
    stored first, so that the planner knows their size: a short list is sent to the documents,
    a long one is joined by a shuffle."""
    spark, name = docs.sparkSession, dropped.columns[0]
    folder = new_folder(spark, "dropped-rows")
    dropped.write.parquet(folder)
    numbers = spark.read.schema(f"`{name}` long").parquet(folder)
    return rows.join(numbers, name, "left_anti").select(docs.columns)


def _all_but_one(rows: DataFrame, name: str, members: DataFrame, best: Column) -> DataFrame:
    """Numbers of all ``rows`` except one of each ``group`` of ``members``: the one with ``best``, an
    aggregate of the struct ``rank``, which ends in the ``number``. Groups are reduced to it before
    and after the shuffle, and the rest goes by number, so a large group is never in one place."""
    kept = members.groupBy("group").agg(best.alias("best")).select(F.col("best.number").alias(name))
    return rows.select(name).join(kept, name, "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every language of the corpus, and
    number the rows that stay. An empty table stays empty, here and in all stages; null texts
    count as empty."""
    return _with_numbers(docs.where(~language_of(fit_languages(docs), text_of("text"))["rejected"]))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text, without regard to the case of A-Z: one with the largest id, found
    by the index of text digests. Null and empty texts are copies of each other."""
    rows, name = _numbered(docs)
    return _without(docs, rows, rows.select(name).join(rows_to_keep(rows, name), name, "left_anti"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: one with the smallest id. Texts without words
    are one group."""
    rows, name = _numbered(docs)
    groups = near_copies(rows, words=3, max_bits=2, id_column=name).select(
        F.col("doc_id").alias(name), F.col("component_id").alias("group")
    )
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(name).alias("number")).alias("rank")
    members = groups.join(rows.select(name, rank), name)
    return _without(docs, rows, _all_but_one(rows, name, members, F.min("rank")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark. Null and empty texts hold none."""
    rows, name = _numbered(docs)
    found = contaminated(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=name)
    return _without(docs, rows, found.select(F.col("doc_id").alias(name)).distinct())


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in the training mix, as ``mix_position``."""
    name = _row_column(docs)
    return mix_sources(docs.drop(name) if name else docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stored = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
