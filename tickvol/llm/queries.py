"""Jobs over a data root that holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as
``<name>.parquet``. Each takes ``(spark, root)`` and covers its whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickvol.llm import (
    byte_pairs,
    contamination,
    divergence,
    exact_dedup,
    extraction,
    language,
    language_model,
    mixing,
    secret_scan,
    simhash,
    spelling,
    toxicity,
    warc,
)
from tickvol.llm.common import new_folder

#: What ``source_divergence`` returns, for DuckDB.
SOURCE_DIVERGENCE_SQL = Path(__file__).with_name("source_divergence.sql").read_text()


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC under the shared folder and report the records read back."""
    return warc.archive_round_trip(spark, _table(spark, root, "pages"), new_folder(spark, "warc"))


def exact_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.exact_copies(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(_table(spark, root, "documents"))


def near_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, by three-word shingles and two bits."""
    return simhash.near_copies(_table(spark, root, "documents"), words=3, max_bits=2)


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a language model of the corpus."""
    return language_model.score_documents(_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that occurs in a document, with its number of edits."""
    return contamination.contaminated(
        _table(spark, root, "documents"), _table(spark, root, "benchmark")
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with their places."""
    return secret_scan.secret_report(_table(spark, root, "documents"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_articles(_table(spark, root, "pages"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.rate_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a mix in which each source has the square root of its size
    as weight."""
    docs = _table(spark, root, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs)


def document_tokens(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document and the text decoded from them, as digests.
    ``ranks`` is a rank file, by default the multilingual one in the folder TOKENIZER_DIR."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_pairs.token_report(_table(spark, root, "documents"), byte_pairs.read_ranks(path))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the wording of each source lies from the others in its language, and its own
    ten leading terms."""
    return divergence.source_divergence(_table(spark, root, "documents"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every frequent word of the documents with the common form that it is a variant of."""
    return spelling.spelling_variants(spelling.word_counts(_table(spark, root, "documents")))
