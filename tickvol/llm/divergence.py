"""How the wording of each source differs from that of the others in its language.

Terms travel as 64-bit digests. Each task writes what it counted to storage, and shuffles take only
digests and numbers from there. Once it is known which digests are frequent enough, their
text is looked at: the least and the greatest term behind each. Where these differ, several
terms share a digest, and their counts are taken anew by term. Text comes back for the few
terms that are reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvol.llm.common import bytes_of, new_folder, steps, text_of
from tickvol.session import checkpointed

HELD_TERMS = 1_000_000  # counts that a task holds before it writes them
SCALE = 1_000_000_000  # shares are whole numbers of parts in so many
CELLS = 1 << 20  # numbers that are compared at once
GROUP = ["lang", "source"]
KEY = ["lang", "digest", "twin"]


def _letters() -> np.ndarray:
    """What each byte of a UTF-8 text is in a term: A-Z lower-cased, 0 for what is in none."""
    table = np.arange(256, dtype=np.uint8)
    upper, lower = (np.arange(ord(a), ord(a) + 26) for a in "Aa")
    table[:128] = 0
    table[upper] = table[lower] = lower
    return table


LETTERS = _letters()


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of some texts (UTF-8 as binary, without nulls), and the number of the text that
    each is from."""
    _, places, values = texts.buffers()
    bounds = np.frombuffer(places, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        return pa.array([], pa.binary()), np.zeros(0, np.int64)
    data = LETTERS[np.frombuffer(values, np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = data > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    first[heads] = inside[heads]  # a term ends where its text does
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts = np.flatnonzero(first)
    ends = np.cumsum(np.flatnonzero(last) + 1 - starts, dtype=np.int32)
    offsets = np.concatenate((np.zeros(1, np.int32), ends))
    terms = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return terms, np.searchsorted(bounds, starts, "right") - 1


def _counts(batch: pa.RecordBatch, groups: np.ndarray) -> pa.Table:
    """Occurrences (``n``) and documents (``docs``) of each term by group, of which ``groups`` has each
    row's."""
    terms, rows = terms_of(batch.column("text"))
    coded = terms.dictionary_encode()
    size = max(1, len(coded.dictionary))
    keys = (groups[rows] * size + coded.indices.to_numpy()) * len(batch) + rows
    each, n = np.unique(keys, return_counts=True)  # of each term and document
    both, first, docs = np.unique(each // len(batch), return_index=True, return_counts=True)
    return pa.table(
        {
            "source": both // size,
            "term": coded.dictionary.take(pa.array(both % size)),
            "n": np.add.reduceat(n, first) if len(n) else n,
            "docs": docs,
        }
    )


def _counted(batches: Iterator[pa.RecordBatch], numbers: dict[tuple[str, str], int]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by source; terms are sorted, which makes them small
    in storage. ``first`` marks one row of each term and language."""
    langs = {lang: i for i, lang in enumerate(sorted({lang for lang, _ in numbers}))}
    names = pa.array(list(langs), pa.string())
    lang_of = np.zeros(len(numbers), np.int64)
    for (lang, _), number in numbers.items():
        lang_of[number] = langs[lang]
    held: list[pa.Table] = []
    size = 0

    def merged() -> pa.Table:
        table = pa.concat_tables(held).group_by(["source", "term"], use_threads=False)
        return table.aggregate([("n", "sum"), ("docs", "sum")]).rename_columns({"n_sum": "n", "docs_sum": "docs"})

    def sent(table: pa.Table) -> Iterator[pa.RecordBatch]:
        coded = table.column("term").combine_chunks().dictionary_encode()
        order = pc.sort_indices(coded.dictionary)
        rank = np.zeros(len(order), np.int64)
        rank[order.to_numpy()] = np.arange(len(order))
        source = table.column("source").to_numpy()
        term = lang_of[source] * len(rank) + rank[coded.indices.to_numpy()]
        order = np.argsort(term, kind="stable")
        first = np.diff(term[order], prepend=-1) > 0
        rows = table.take(pa.array(order))
        columns = {
            "lang": names.take(pa.array(lang_of[source[order]])),
            "source": rows.column("source").cast(pa.int32()),
            "term": rows.column("term").cast(pa.string()),
            "n": rows.column("n"),
            "docs": rows.column("docs"),
            "first": pa.array(first),
        }
        yield from pa.table(columns).to_batches(100_000)

    for batch in steps(batches, "text"):
        pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        held.append(_counts(batch, np.fromiter(map(numbers.__getitem__, pairs), np.int64, len(batch))))
        size += len(held[-1])
        if size >= 2 * HELD_TERMS:
            held = [merged()]
            size = len(held[0])
            if size >= HELD_TERMS:
                yield from sent(held[0])
                held, size = [], 0
    if held:
        yield from sent(merged())


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written and read again, so that the planner knows their size: where they are few,
    they go to the rows that they are joined with."""
    folder = new_folder(rows.sparkSession, "terms")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _texts(docs: DataFrame) -> DataFrame:
    """``lang`` and ``source`` of the documents, null as empty, with the whole text."""
    return docs.select(text_of("lang").alias("lang"), text_of("source").alias("source"), bytes_of("text").alias("text"))


def term_counts(
    docs: DataFrame,
    numbers: dict[tuple[str, str], int],
    min_docs: int = 10,
    digest: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Counts of the terms that at least ``min_docs`` documents of their language hold, by
    source, and the terms' text.

    The counts have ``lang, digest, twin, source, n``, where ``source`` is the number in ``numbers`` and
    ``twin`` tells apart terms that share a digest; it is 0 for all others. The texts have ``lang,
    digest, twin, term``. ``digest`` is made from the column ``term``.
    """
    counted = _texts(docs).mapInArrow(
        lambda batches: _counted(batches, numbers), "lang string, source int, term string, n long, docs long, first boolean"
    )
    rows = _stored(counted).withColumn("digest", F.xxhash64("term") if digest is None else digest)
    by_digest = ["lang", "digest"]
    frequent = F.sum("docs") >= min_docs
    kept = _stored(rows.groupBy(*by_digest).agg(frequent.alias("kept")).where("kept").select(*by_digest))

    # Each text once, before the least and the greatest are taken.
    texts = rows.where("first").join(kept, by_digest, "left_semi").select(*by_digest, "term").distinct()
    ends = checkpointed(docs.sparkSession, texts.groupBy(*by_digest).agg(F.min("term").alias("term"), F.max("term").alias("last")))
    shared = _stored(ends.where("term != last").select(*by_digest))
    alone = ends.where("term = last").select(*by_digest, F.lit(0).alias("twin"), "term")

    twins = rows.join(shared, by_digest, "left_semi")
    order = Window.partitionBy(*by_digest).orderBy("term")
    named = twins.groupBy(*by_digest, "term").agg(frequent.alias("kept")).where("kept").select(
        *by_digest, F.row_number().over(order).alias("twin"), "term"
    )
    named = checkpointed(docs.sparkSession, named)
    single = rows.join(kept.join(shared, by_digest, "left_anti"), by_digest, "left_semi").withColumn("twin", F.lit(0))
    counts = single.select(*KEY, "source", "n").unionByName(
        twins.join(named, [*by_digest, "term"]).select(*KEY, "source", "n")
    )
    return counts.groupBy(*KEY, "source").agg(F.sum("n").alias("n")), alone.unionByName(named.select(*KEY, "term"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Share of a term in parts of ``SCALE``, as if each term occurred twice more. The product
    may need more than 64 bits."""
    parts = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", parts, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(terms: DataFrame, absent: dict[str, dict[int, int]]) -> DataFrame:
    """(``lang``, ``source``, ``item``, ``value``) of all pairs of sources, in both orders, summed over
    ``terms``: each with its language and the ``shares`` (``source``, ``p``) of those that use it.
    ``absent`` has the share of a term that a source doesn't use, by language and source."""
    shared = terms.sparkSession.sparkContext.broadcast(absent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                rest = shared.value[lang]
                names, size = pa.array(list(rest), pa.int32()), len(rest)
                lists = batch.column("shares").filter(pc.equal(batch.column("lang"), lang))
                total = sums.setdefault(lang, np.zeros((size, size), np.int64))
                step = max(1, CELLS // size)
                for start in range(0, len(lists), step):
                    part = lists.slice(start, step)
                    given = part.flatten()
                    table = np.tile(np.array(list(rest.values()), np.int64), (len(part), 1))
                    rows = np.repeat(np.arange(len(part)), pc.list_value_length(part).to_numpy())
                    columns = pc.index_in(given.field("source"), names).to_numpy()
                    table[rows, columns] = given.field("p").to_numpy()
                    for a in range(size - 1):
                        own, other = table[:, a : a + 1], table[:, a + 1 :]
                        total[a, a + 1 :] += ((own - other) ** 2 // (own + other)).sum(axis=0)
        for lang, total in sums.items():
            names = np.array(list(shared.value[lang]), np.int32)
            both = total + total.T
            for source, values in zip(names, both, strict=True):
                columns = [pa.array([lang] * len(names), pa.string()), np.full(len(names), source), names, values]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "source", "item", "value"])

    parts = terms.select("lang", "shares").mapInArrow(compare, "lang string, source int, item int, value long")
    return parts.groupBy("source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, min_docs: int = 10, top: int = 10, digest: Column | None = None
) -> DataFrame:
    """How far each source's choice of terms lies from the others' in its language.

    Terms are runs of letters and of all characters beyond ASCII, A-Z lower-cased; those in at
    least ``min_docs`` documents of a language count there. For every source (``lang``,
    ``source``), the part ``pair`` has all other sources of its language as ``item``, ranked by how
    much they differ, and the part ``term`` the ``top`` terms that the source uses more than its
    language does. Ties go to the first item in UTF-8 order.

    Null texts, languages and sources count as empty. Repeated rows count each time. Sources
    without terms, and languages without frequent ones, still have their pairs. An empty table
    gives an empty result. The driver and the tasks hold a few numbers per source, of which
    there are few next to the result: it has a row for each pair.
    """
    spark = docs.sparkSession
    names = [tuple(r) for r in _texts(docs).select(*GROUP).distinct().orderBy(*GROUP).collect()]
    if not names:
        return spark.createDataFrame([], "lang string, source string, part string, item string, value long, rank int")
    counts, texts = term_counts(docs, {g: i for i, g in enumerate(names)}, min_docs, digest)
    uses = F.collect_list(F.struct("source", "n")).alias("uses")
    terms = checkpointed(spark, counts.groupBy(*KEY).agg(uses, F.sum("n").alias("lang_n")))

    langs = {r.lang: r for r in terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("total")).collect()}
    totals = dict(terms.select(F.inline("uses")).groupBy("source").agg(F.sum("n")).collect())
    absent: dict[str, dict[int, int]] = defaultdict(dict)
    sizes = []
    for i, (lang, source) in enumerate(names):
        kept, lang_total = (langs[lang].terms, langs[lang].total) if lang in langs else (0, 0)
        sizes.append((i, lang, source, totals.get(i, 0), kept, lang_total))
        absent[lang][i] = 2 * SCALE // (totals.get(i, 0) + 2 * kept) + 1 if kept else 0
    groups = spark.createDataFrame(sizes, "number int, lang string, source string, total long, terms long, lang_total long")
    numbers = F.broadcast(groups)  # one row per source, as the driver holds

    own = numbers.select(F.col("number").alias("source"), "total", "terms", "lang_total")
    used = terms.select(*KEY, "lang_n", F.inline("uses")).join(own, "source").select(
        *KEY, "source",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    shares = used.groupBy(*KEY).agg(F.collect_list(F.struct("source", "p")).alias("shares"))
    leading = used.where("p > q").select(*KEY, "source", _divergence(F.col("p"), F.col("q")).alias("value"))
    by_value = Window.partitionBy("source").orderBy(F.col("value").desc())
    leading = leading.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top)
    leading = leading.join(texts, KEY).select("source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    others = groups.select("lang", F.col("number").alias("item"), F.col("source").alias("name"))
    pairs = groups.select("lang", F.col("number").alias("source")).join(others, "lang").where("source != item")
    pairs = pairs.join(_pair_sums(shares, dict(absent)), ["source", "item"], "left").select(
        "source", F.lit("pair").alias("part"), F.col("name").alias("item"), F.coalesce("value", F.lit(0).cast("long")).alias("value")
    )
    order = Window.partitionBy("source", "part").orderBy(F.col("value").desc(), "item")
    ranked = pairs.unionByName(leading).withColumn("rank", F.row_number().over(order))
    ranked = ranked.where((F.col("part") == "pair") | (F.col("rank") <= top)).withColumnRenamed("source", "number")
    return ranked.join(numbers, "number").select(*GROUP, "part", "item", "value", "rank")
