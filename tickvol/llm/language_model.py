"""A word bigram language model whose counts live in a log-frequency Bloom filter.

Training counts every word and every pair of neighbours in the corpus. The pairs are spread
over shards by hash, with about as many in each however large the corpus is, and each shard
becomes one filter. Scoring probes the filters for the counts of a word, of the word before
it and of the pair, and blends the two estimates of the word's probability.

Next to the model's score stands a plain word-frequency score from exact counts. The few
words that make up most of any text are looked up in a small table that all workers get;
the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickvol.llm import frequency_filter as ff
from tickvol.llm.common import bytes_of, fold, new_folder, open_folder, schema_with, steps

FOLDS, HELD_OUT = 7, 2
COMMON_WORDS = 1 << 17  # the most frequent words that every worker holds, at most
SHARD_TOKENS = 2_000_000
CHUNK_TOKENS = 1_000_000  # tokens whose pairs are counted before they are sent on
BROADCAST_BYTES = 128 << 20  # filters that each worker may hold
GROUP_BYTES = 64 << 20  # filters that a task loads at once, beyond that
DISCOUNT = 0.75  # taken from each word's count for the words not seen
WORD_WEIGHT = 0.7  # of the estimate that passes over the word before
END = b"\xff"  # a byte that no UTF-8 text holds
_START = np.uint64(0x5354415254)


@dataclass
class Tokens:
    """The tokens of some texts as places in a list of distinct ones. Each text ends in
    ``END``."""

    words: pa.Array  # binary
    places: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    """Lower-cased (A-Z) runs of anything but ASCII white space, then the end, of each text
    (UTF-8 as binary, without nulls)."""
    ended = pc.binary_join_element_wise(texts, END, b" ").view(pa.string())
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_trim_whitespace(ended)))
    coded = lists.flatten().view(pa.binary()).dictionary_encode()
    lengths = np.diff(lists.offsets.to_numpy()).astype(np.int64)
    places = coded.indices.to_numpy().astype(np.int64)
    return Tokens(coded.dictionary, places, np.cumsum(lengths) - lengths, lengths)


def word_counts(docs: DataFrame) -> DataFrame:
    """(``token``, ``n``) over all rows of ``docs`` (``text`` binary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = 0

        def merged() -> pa.Table:
            table = pa.concat_tables(held).group_by("token", use_threads=False).aggregate([("n", "sum")])
            return table.rename_columns({"n_sum": "n"}).select(["token", "n"])

        for batch in steps(batches, "text"):
            found = tokens_of(batch.column("text"))
            held.append(pa.table({"token": found.words, "n": np.bincount(found.places)}))
            size += len(found.words)
            if size > 500_000:
                held = [merged()]
                size = len(held[0])
                if size > 250_000:
                    yield from held[0].to_batches()
                    held, size = [], 0
        if held:
            yield from merged().to_batches()

    parts = docs.select("text").mapInArrow(count, "token binary, n long")
    return parts.groupBy("token").agg(F.sum("n").alias("n"))


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64, len(words))


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ff.mixed(before * np.uint64(0x9E3779B97F4A7C15) + words)


def _before(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.roll(words, 1)
    out[starts] = _START
    return out


def _sharded(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard in the high half, 32-bit key within it in the low half."""
    mixed = ff.mixed(keys)
    return (mixed >> np.uint64(32)) % np.uint64(shards) << np.uint64(32) | mixed & np.uint64(0xFFFFFFFF)


def _counted(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Packed counts of words and pairs, one row per chunk of text and shard."""
    held, size = [], 0

    def rows() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        names, firsts = np.unique(keys >> np.uint64(32), return_index=True)
        parts = zip(np.split(keys, firsts[1:]), np.split(counts, firsts[1:]), strict=True)
        packed = [(len(k), ff.pack(k.astype(np.uint32), c)) for k, c in parts]
        return pa.RecordBatch.from_pydict(
            {
                "shard": pa.array(names.astype(np.int64)),
                "size": pa.array([n for n, _ in packed], pa.int64()),
                "packed": pa.array([p for _, p in packed], pa.binary()),
            }
        )

    for batch in steps(batches, "text"):
        found = tokens_of(batch.column("text"))
        words = _hashes(found.words)[found.places]
        before = _before(words, found.starts)
        starts = np.full(len(found.starts), _START)
        for keys in (words, starts, _pairs(before, words)):
            held.append(_sharded(keys, shards))
        size += len(words)
        if size >= CHUNK_TOKENS:
            yield rows()
            held.clear()
            size = 0
    if held:
        yield rows()


@dataclass
class CountFilters:
    """Filters in shared storage, one file per shard."""

    shards: int
    folder: str
    size: int  # bytes of all

    def load(self, shards: range) -> LoadedFilters:
        fs, root = open_folder(self.folder)
        parts = []
        for shard in shards:
            path = f"{root}/{shard}.bits"
            if fs.get_file_info(path).type == FileType.NotFound:  # no key fell there
                parts.append(np.zeros(1, np.uint64))
                continue
            with fs.open_input_stream(path) as stream:
                parts.append(np.frombuffer(stream.read(), "<u8"))
        return LoadedFilters(self.shards, shards.start, np.concatenate(parts), np.array([len(p) for p in parts]))


@dataclass
class LoadedFilters:
    """Filters of neighbouring shards, from ``first`` on, one after another."""

    shards: int  # of all filters
    first: int
    packed: np.ndarray
    sizes: np.ndarray

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return self.placed_counts(_sharded(keys, self.shards))

    def placed_counts(self, placed: np.ndarray) -> np.ndarray:
        shard = (placed >> np.uint64(32)).astype(np.int64)
        return ff.lookup(self.packed, self.sizes, shard - self.first, placed.astype(np.uint32))


def count_filters(docs: DataFrame, tokens: int) -> CountFilters:
    """Filters over the counts of all words and pairs in ``docs`` (``text`` binary)."""
    spark = docs.sparkSession
    shards, folder = max(1, -(-tokens // SHARD_TOKENS)), new_folder(spark, "count-filters")

    def build(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        parts = [
            ff.unpack(p.as_py(), n.as_py())
            for p, n in zip(table.column("packed"), table.column("size"), strict=True)
        ]
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([c for _, c in parts])).astype(np.int64)
        packed = ff.build(keys, counts)
        fs, root = open_folder(folder)
        fs.create_dir(root, recursive=True)
        # Attempts of a task write the same bytes, and only a whole file gets the name.
        draft = f"{root}/{shard}-{np.random.default_rng().integers(1 << 62)}"
        with fs.open_output_stream(draft) as out:
            out.write(packed.astype("<u8").tobytes())
        fs.move(draft, f"{root}/{shard}.bits")
        return pa.table({"shard": [shard], "bytes": [packed.nbytes]})

    rows = docs.select("text").mapInArrow(
        lambda batches: _counted(batches, shards), "shard long, size long, packed binary"
    )
    sizes = rows.groupBy("shard").applyInArrow(build, "shard long, bytes long")
    return CountFilters(shards, folder, sizes.agg(F.sum("bytes")).first()[0] or 0)


def _keys(found: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the distinct words and of the beginning of a text, then of the pair that each
    token makes with the one before it; and the places of both among the former."""
    hashes = np.append(_hashes(found.words), _START)
    before = np.roll(found.places, 1)
    before[found.starts] = len(hashes) - 1
    return hashes, _pairs(hashes[before], hashes[found.places]), found.places, before


def _log10_probabilities(
    counts: Callable[[np.ndarray], np.ndarray], found: Tokens, tokens: int, types: int
) -> np.ndarray:
    """Of each token, given the one before it, from the ``counts`` of keys."""
    words, both, places, before = _keys(found)
    single = counts(words)
    own, context = single[places], single[before]
    pairs = np.minimum(counts(both), np.minimum(own, context))
    unseen = DISCOUNT * max(types, 1) / max(tokens, 1)
    alone = np.where(own > 0, (own - DISCOUNT) / max(tokens, 1), min(unseen, 1.0))
    joint = WORD_WEIGHT * alone + (1 - WORD_WEIGHT) * pairs / np.maximum(context, 1)
    return np.log10(np.minimum(np.where(context > 0, joint, alone), 1.0))


def _scored_by_shuffle(docs: DataFrame, filters: CountFilters, score: Callable, schema: str) -> DataFrame:
    """``score(batch, counts)`` of all ``docs``, for filters that are too large for every worker.

    The documents are stored in chunks. The distinct keys of a chunk go to the tasks that load
    their filters, a few at a time, and one byte for each comes back to the chunk's text. What
    is shuffled and read so grows with the text and the filters, not with their product.
    """
    spark, shards = docs.sparkSession, filters.shards
    each = max(1, GROUP_BYTES * shards // filters.size)  # shards that are loaded at once

    def distinct(texts: pa.Array) -> np.ndarray:
        return np.unique(_sharded(np.concatenate(_keys(tokens_of(texts))[:2]), shards))

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            keys = distinct(batch.column("text"))
            parts, firsts = np.unique((keys >> np.uint64(32)) // np.uint64(each), return_index=True)
            packed = [k.tobytes() for k in np.split(keys, firsts[1:])]
            asked = [{"part": i, "keys": k} for i, k in zip(parts.tolist(), packed, strict=True)]
            kind = pa.list_(pa.struct([("part", pa.int64()), ("keys", pa.binary())]))
            chunk = pa.repeat(batch.column("row")[0], len(batch))
            # The first document of a chunk carries its keys.
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, chunk, pa.array([asked] + [None] * (len(batch) - 1), kind)],
                [*batch.schema.names, "chunk", "asked"],
            )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = loaded = None
        for batch in batches:
            levels = []
            for here, keys in zip(batch.column("part").to_pylist(), batch.column("keys"), strict=True):
                if here != part:
                    part, loaded = here, None  # frees the last ones first
                    loaded = filters.load(range(here * each, min(shards, here * each + each)))
                found = loaded.placed_counts(np.frombuffer(keys.as_py(), np.uint64))
                levels.append(np.searchsorted(ff.VALUES, found).astype(np.uint8).tobytes())
            columns = [batch.column("chunk"), batch.column("part"), pa.array(levels, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "part", "levels"])

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        batch = texts.drop_columns("chunk").combine_chunks().to_batches()[0]
        known = distinct(batch.column("text"))
        levels = b"".join(answers.sort_by("part").column("levels").to_pylist())
        values = ff.VALUES[np.frombuffer(levels, np.uint8)]

        def counts(keys: np.ndarray) -> np.ndarray:
            return values[np.searchsorted(known, _sharded(keys, shards))]

        return pa.Table.from_batches([score(batch, counts)])

    columns = schema_with(docs, docs.columns, "chunk long, asked array<struct<part:long,keys:binary>>")
    folder = new_folder(spark, "scored-chunks")
    docs.mapInArrow(chunked, columns).write.parquet(folder)
    stored = spark.read.schema(columns).parquet(folder)
    asked = stored.select("chunk", F.inline("asked")).repartition("part").sortWithinPartitions("part")
    answers = asked.mapInArrow(answer, "chunk long, part long, levels binary")
    texts = stored.select("chunk", *docs.columns).groupBy("chunk")
    return texts.cogroup(answers.groupBy("chunk")).applyInArrow(scored, schema)


def _common_limit(vocabulary: DataFrame) -> float:
    """A count that at most ``COMMON_WORDS`` words exceed, from a histogram of counts."""
    step = F.floor(F.log2("n") * 4)
    rows = vocabulary.groupBy(step.alias("step")).count().collect()
    above = 0
    for row in sorted(rows, reverse=True):
        above += row[1]
        if above > COMMON_WORDS:
            return 2 ** ((row[0] + 1) / 4)
    return 0.0


def score_documents(docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Score every document by a model learned from six folds in seven.

    ``score`` is the model's log10 probability of the whole text and its end; ``base_score``
    that of add-one word frequencies. ``n_tokens`` counts words and the end, ``n_known``
    those seen in training and ``train_tokens`` all tokens of training. Null texts count as
    empty: they have the end alone. Repeated rows each get a row. An empty table gives an
    empty result. Very long texts are scored whole, each in one step.

    Filters of up to ``broadcast_bytes`` go to all workers, of which each holds a copy; larger
    ones stay in shared storage, and the texts' keys are sent to them, with equal scores.
    """
    spark = docs.sparkSession
    rows = docs.select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), bytes_of("text").alias("text")
    )
    training = rows.where("not held_out")
    vocabulary = word_counts(training).persist(StorageLevel.DISK_ONLY)
    tokens, types = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    limit = _common_limit(vocabulary)
    common = {bytes(r[0]): math.log10(r[1] + 1) for r in vocabulary.where(F.col("n") > limit).collect()}
    known = spark.sparkContext.broadcast(common)
    filters = count_filters(training, tokens)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    out = "token binary, n long, n_tokens long, n_known long, base double, score double"

    def score(batch: pa.RecordBatch, counts: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
        log_of = known.value.get
        found = tokens_of(batch.column("text"))
        places, starts, lengths, size = found.places, found.starts, found.lengths, len(found.words)
        logs = _log10_probabilities(counts, found, tokens, types)
        # Common words are summed here; of the others, each text's counts are sent on.
        log = np.array([log_of(w, np.nan) for w in found.words.to_numpy(zero_copy_only=False)])[places]
        rare = np.isnan(log)
        at = np.repeat(np.arange(len(starts)), lengths)
        words, n = np.unique(at[rare] * size + places[rare], return_counts=True)
        at, words = np.divmod(words, size)
        none = np.zeros(len(at), np.int64)
        # First a row per document, under a token that no text has; then its rare words.
        names = pa.array([b" %d" % r for r in batch.column("row").to_pylist()], pa.binary())
        rows = pa.array(np.concatenate((np.arange(len(starts)), at)))
        columns = [batch.column(c).take(rows) for c in ("row", "doc_id", "held_out")] + [
            pa.concat_arrays([names, found.words.take(pa.array(words))]),
            pa.array(np.concatenate((np.zeros(len(starts), np.int64), n))),
            pa.array(np.concatenate((lengths, none))),
            pa.array(np.concatenate((np.add.reduceat((~rare).astype(np.int64), starts), none))),
            pa.array(np.concatenate((np.add.reduceat(np.where(rare, 0, log), starts), none))),
            pa.array(np.concatenate((np.add.reduceat(logs, starts), none))),
        ]
        names = ["row", "doc_id", "held_out", *(c.split()[0] for c in out.split(", "))]
        return pa.RecordBatch.from_arrays(columns, names)

    numbered = rows.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "held_out", "text")
    schema = f"row long, doc_id {id_type}, held_out boolean, {out}"
    if filters.size <= broadcast_bytes:
        shared = spark.sparkContext.broadcast(filters.load(range(filters.shards)))
        parts = numbered.mapInArrow(lambda batches: (score(b, shared.value.counts) for b in steps(batches, "text")), schema)
    else:
        parts = _scored_by_shuffle(numbered, filters, score, schema)
    rare = vocabulary.where(F.col("n") <= limit).select("token", F.col("n").alias("c"))
    each = parts.join(rare, "token", "left")
    sums = each.groupBy("row", "doc_id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 1)).alias("base"),
        F.sum("score").alias("score"),
    )
    return sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(tokens + types + 1)).alias("base_score"),
        "score",
    )
