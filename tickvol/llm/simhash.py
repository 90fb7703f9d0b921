"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most 2h bits have a value in common among all values
within h bits of each. So every distinct fingerprint is sent out once for each value within
half the allowed distance, and fingerprints that arrive at one value are linked. At most
1 + 64 fingerprints can meet at a value when h is 1, whatever the data, so no group is large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickvol.llm.common import bytes_of
from tickvol.llm.components import connected_components
from tickvol.session import checkpointed

BITS = 64
SEED = 42
_STEP = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number: a bit is set if it is set in over
    half the XXH64 values of the text's shingles, repeats included.

    A-Z count as a-z. A text with fewer words than a shingle has one shingle, the whole
    sequence; one without words has fingerprint 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(tokens))
    starts, ends = starts[: len(tokens) - size + 1], ends[size - 1 :]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), _STEP):
        spans = zip(starts[i : i + _STEP].tolist(), ends[i : i + _STEP].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """(``doc_id``, ``print``) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "print"]
            )

    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), bytes_of(text_column).alias("text")
    )
    return rows.mapInArrow(compute, "doc_id long, print long")


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a > b) that join all distinct fingerprints within ``max_bits`` of each other,
    directly or through others."""
    half = max_bits // 2
    flips = [
        sum(1 << i for i in bits) for n in range(half + 1) for bits in combinations(range(BITS), n)
    ]
    signed = [x - (1 << BITS) if x >> (BITS - 1) else x for x in flips]
    met = prints.select(
        "print", F.explode(F.array(*(F.lit(x).cast("long") for x in signed))).alias("flip")
    ).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("variant"))
    low = F.min("print").over(Window.partitionBy("variant"))
    pairs = met.select(F.col("print").alias("a"), low.alias("b")).where("a != b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_copies(
    docs: DataFrame,
    words: int = 3,
    max_bits: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or fewer, an even
    number; ``component_id`` is the smallest id that links lead to, the document's own
    included. Null texts count as empty, and all texts without words are linked. Null ids
    are passed over when the smallest is taken. An empty table gives an empty result.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even, so that variants meet halfway")
    spark = docs.sparkSession
    rows = checkpointed(spark, fingerprints(docs, id_column, text_column, words))
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(_links(prints.select("print"), max_bits))
    rooted = prints.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("print", "component_id")
    return rows.join(groups, "print").select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
    )
