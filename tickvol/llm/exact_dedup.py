"""Exact deduplication over a sharded cuckoo-filter index of text digests.

The digests of live texts are spread over shards by hash. A shard keeps short fingerprints
in buckets of four slots, and beside each slot the place of the full digest in a key store.
A lookup that finds no fingerprint is certainly new; one that does is verified against the
stored digest. When an insertion finds no room, the filter doubles and is refilled from the
stored keys. Deletion clears the slot and frees the key's place for the next digest, so an index
can follow a changing corpus and stays as large as its live digests ever were.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.common import ascii_lower, text_of

SLOTS = 4
MAX_KICKS = 200
KEY_BYTES = 32
_NO_ID = -(2**63)  # stands for a null id, below every other
_INDEX = "digest binary, keep_id long, group_size long"
_ARROW = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


class CuckooIndex:
    """Live 32-byte digests, each with its largest document id and number of copies."""

    def __init__(self, buckets: int = 1024):
        self.keys = bytearray()
        self.top = array("q")
        self.copies = array("q")  # 0: deleted
        self.free: list[int] = []  # places of deleted digests
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = array("H", bytes(2 * SLOTS * buckets))  # 0: free
        self.rows = array("q", bytes(8 * SLOTS * buckets))

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[:2]) or 1
        first = int.from_bytes(key[2:10]) & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _slot(self, key: bytes) -> int:
        """Slot of a key, or -1; fingerprint hits are verified against the stored key."""
        mark, first, second = self._places(key)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.prints[slot] == mark:
                    at = self.rows[slot] * KEY_BYTES
                    if self.keys[at : at + KEY_BYTES] == key:
                        return slot
        return -1

    def __contains__(self, key: bytes) -> bool:
        return self._slot(key) >= 0

    def insert(self, key: bytes, top: int, copies: int) -> None:
        slot = self._slot(key)
        if slot >= 0:
            row = self.rows[slot]
            self.top[row] = max(self.top[row], top)
            self.copies[row] += copies
            return
        if self.free:
            row = self.free.pop()
            self.keys[row * KEY_BYTES : (row + 1) * KEY_BYTES] = key
            self.top[row], self.copies[row] = top, copies
        else:
            row = len(self.top)
            self.keys += key
            self.top.append(top)
            self.copies.append(copies)
        if not self._place(key, row):
            self._resize()

    def delete(self, key: bytes) -> bool:
        """Remove a digest with all its copies; false if it isn't live."""
        slot = self._slot(key)
        if slot < 0:
            return False
        self.copies[self.rows[slot]] = 0
        self.free.append(self.rows[slot])
        self.prints[slot] = 0
        return True

    def _place(self, key: bytes, row: int) -> bool:
        mark, bucket, second = self._places(key)
        for place in (bucket, second):
            for slot in range(place * SLOTS, place * SLOTS + SLOTS):
                if not self.prints[slot]:
                    self.prints[slot], self.rows[slot] = mark, row
                    return True
        for kick in range(MAX_KICKS):
            slot = bucket * SLOTS + (row + kick) % SLOTS
            mark, self.prints[slot] = self.prints[slot], mark
            row, self.rows[slot] = self.rows[slot], row
            bucket = self._other(bucket, mark)
            for free in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.prints[free]:
                    self.prints[free], self.rows[free] = mark, row
                    return True
        return False

    def _resize(self) -> None:
        """Double the filter and refill it from the stored keys."""
        buckets = self.mask + 1
        while True:
            buckets *= 2
            self._clear(buckets)
            if all(
                self._place(bytes(self.keys[r * KEY_BYTES : (r + 1) * KEY_BYTES]), r)
                for r in range(len(self.top))
                if self.copies[r]
            ):
                return

    def live(self, step: int = 50_000) -> Iterator[dict[str, list]]:
        for start in range(0, len(self.top), step):
            rows = [r for r in range(start, min(start + step, len(self.top))) if self.copies[r]]
            yield {
                "digest": [bytes(self.keys[r * KEY_BYTES : (r + 1) * KEY_BYTES]) for r in rows],
                "keep_id": [self.top[r] for r in rows],
                "group_size": [self.copies[r] for r in rows],
            }


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest and batch, so that a text with very many copies stays small
    before the shuffle."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).group_by("digest")
        table = table.aggregate([("keep_id", "max"), ("group_size", "sum")])
        table = table.rename_columns(
            {"keep_id_max": "keep_id", "group_size_sum": "group_size"}
        ).select(_ARROW.names)
        yield from table.cast(_ARROW).to_batches()


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = CuckooIndex()
    for batch in batches:
        for key, top, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if copies:
                index.insert(key, top, copies)
            else:
                index.delete(key)
    for rows in index.live():
        yield pa.RecordBatch.from_pydict(rows, schema=_ARROW)


def live_digests(
    added: DataFrame,
    stored: DataFrame | None = None,
    removed: DataFrame | None = None,
    shards: int | None = None,
) -> DataFrame:
    """The index after a change: one row per live digest with the largest id of its copies
    and their number.

    ``added`` and ``stored`` have the index's columns (``digest`` binary of 32 bytes,
    ``keep_id``, ``group_size``); ``removed`` has ``digest``. Stored digests are loaded
    first, then removals apply, then additions. ``shards`` defaults to the number of shuffle
    partitions; a shard takes about 70 bytes for each of its digests.
    """
    n = shards or int(added.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = added.select(_ARROW.names).mapInArrow(_combined, _INDEX)
    if stored is None and removed is None:
        return rows.repartition(n, "digest").mapInArrow(_indexed, _INDEX)
    rows = rows.withColumn("step", F.lit(2))
    if stored is not None:
        rows = rows.unionByName(stored.select(_ARROW.names).withColumn("step", F.lit(0)))
    if removed is not None:
        gone = removed.select("digest", F.lit(_NO_ID).alias("keep_id"))
        rows = rows.unionByName(gone.withColumns({"group_size": F.lit(0), "step": F.lit(1)}))
    ordered = rows.repartition(n, "digest").sortWithinPartitions("step").drop("step")
    return ordered.mapInArrow(_indexed, _INDEX)


def _entries(digests: DataFrame, *kept: str) -> DataFrame:
    """Index rows of documents given by ``doc_id`` and ``text_sha256``, and the columns ``kept``."""
    return digests.select(
        F.unhex("text_sha256").alias("digest"),
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        *kept,
    )


def rows_to_keep(docs: DataFrame, row_column: str) -> DataFrame:
    """The ``row_column``, a number that no two rows share, of one row of each text: one with the
    largest ``doc_id``, as in ``exact_copies``, and of rows that share that too, the last.

    Rows meet the index by text and id, so the copies of a text are never in one place.
    """
    digests = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(ascii_lower(text_of("text")), 256).alias("text_sha256"),
        row_column,
    )
    top = live_digests(_entries(digests)).select("digest", "keep_id")
    found = _entries(digests, row_column).join(top, ["digest", "keep_id"])
    return found.groupBy("digest").agg(F.max(row_column).alias(row_column)).select(row_column)


def exact_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """For every document, the copy that stays: the one with the largest id among texts that
    are identical after lower-casing A-Z.

    Null texts count as empty, and empty texts as copies of each other. A null id ranks
    below all others; if a group has no other id, all its rows stay. Rows that share both
    id and text are judged alike. An empty table gives an empty result.
    """
    digests = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.sha2(ascii_lower(text_of(text_column)), 256).alias("text_sha256"),
    )
    index = live_digests(_entries(digests))
    groups = index.where("group_size > 1").select(
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.when(F.col("keep_id") != _NO_ID, F.col("keep_id")).alias("top"),
        "group_size",
    )
    keep = F.coalesce("top", "doc_id")
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
