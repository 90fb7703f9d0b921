"""Benchmark passages in documents, found by the pigeonhole principle.

A passage that occurs in a document with at most k edits still has at least one of its k+1
pieces unchanged. All pieces of all items are looked up in one pass over a text with an
Aho-Corasick automaton; around each hit, Myers' bit-parallel algorithm finds the smallest
edit distance between the item and any stretch of the text. Short items must occur as whole
words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.common import text_of

ERROR_SHARE = 0.05  # edits allowed per character of an item
BLOCK_CHARS = 16 << 20  # benchmark text that is broadcast at once
_WORDS = re.compile(r"\w+")
#: Scripts that write words without spaces: a word may start or end beside any of their letters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normal(text: str) -> str:
    """Lower-cased words joined by single spaces."""
    return " ".join(_WORDS.findall(text.lower()))


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget`` + 1 pieces of an item that cover it, as even as can be, with offsets."""
    n = min(budget, len(item) - 1) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _distances(pattern: str, text: str, anchored: bool = False) -> Iterator[int]:
    """For each end in ``text``, the smallest edit distance of ``pattern`` to a part that ends
    there (Myers 1999); ``anchored`` parts begin where the text does."""
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    for char in text:
        eq = masks.get(char, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        if plus & last:
            score += 1
        elif minus & last:
            score -= 1
        yield score
        plus, minus = (plus << 1 | anchored) & full, minus << 1 & full
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal


def best_distance(pattern: str, text: str, limit: int) -> int | None:
    """Smallest edit distance, up to ``limit``, of ``pattern`` to any part of ``text``; None if
    all are larger."""
    best = len(pattern)
    for score in _distances(pattern, text):
        if score < best:
            best = score
            if not best:
                break
    return best if best <= limit else None


def _border(text: str, at: int) -> bool:
    """Whether a word may start or end at an offset of a normalised text."""
    pair = text[max(0, at - 1) : at + 1]
    return at in (0, len(text)) or " " in pair or bool(_UNSPACED.search(pair))


def best_words(pattern: str, text: str, start: int, limit: int) -> int | None:
    """Smallest edit distance, up to ``limit``, of ``pattern`` to whole words of ``text`` that begin
    within ``limit`` characters of ``start``; None if all are larger."""
    found = [
        score
        for first in range(max(0, start - limit), min(len(text), start + limit + 1))
        if _border(text, first)
        for end, score in enumerate(_distances(pattern, text[first : first + len(pattern) + limit], True), first + 1)
        if score <= limit and _border(text, end)
    ]
    return min(found, default=None)


class Matcher:
    """Finds items of a benchmark in normalised texts. Those shorter than ``min_chars`` must
    occur between word borders."""

    def __init__(self, items: list[str], error_share: float, min_chars: int):
        self.items = items
        self.short = [len(v) < min_chars for v in items]
        self.budgets = [int(len(v) * error_share) for v in items]
        places = defaultdict(list)
        for k, item in enumerate(items):
            for offset, piece in pieces(item, self.budgets[k]):
                places[piece].append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def matches(self, text: str) -> dict[int, int]:
        """Places in ``items`` of those that occur in ``text``, with the fewest edits."""
        spans, out = defaultdict(list), {}
        for end, (length, found) in self.automaton.iter(text):
            for item, offset in found:
                start = end - length + 1 - offset
                if not self.short[item]:
                    spans[item].append(start)
                elif out.get(item) != 0:
                    edits = best_words(self.items[item], text, start, self.budgets[item])
                    if edits is not None:
                        out[item] = min(edits, out.get(item, edits))
        for item, starts in spans.items():
            pattern, budget = self.items[item], self.budgets[item]
            best, start = None, None
            for here in [*sorted(starts), None]:
                if start is not None and (here is None or here > last + 2 * budget):
                    part = text[max(0, start - budget) : last + len(pattern) + budget]
                    found = best_distance(pattern, part, budget)
                    if found is not None and (best is None or found < best):
                        best = found
                    start = None
                if start is None:
                    start = here
                last = here
                if best == 0:
                    break
            if best is not None:
                out[item] = best
        return out


def _blocks(benchmark: DataFrame) -> Iterator[dict[str, list[int]]]:
    """Normalised texts, each with the ids of its items, in blocks of bounded size."""
    block, size = {}, 0
    for key, text in benchmark.toLocalIterator():
        item = normal(text or "")
        if key is None or not item:
            continue
        if size + len(item) > BLOCK_CHARS and block:
            yield block
            block, size = {}, 0
        if item not in block:
            block[item] = []
            size += len(item)
        if key not in block[item]:
            block[item].append(key)
    if block:
        yield block


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_share: float = ERROR_SHARE,
    min_chars: int = 40,
    id_column: str = "doc_id",
) -> DataFrame:
    """(``doc_id``, ``item_id``, ``edits``) for every benchmark item that occurs in a document
    with at most ``error_share`` of its characters edited.

    Case, punctuation and white space don't count. Items shorter than ``min_chars`` must occur
    as whole words. Null ids and texts without words are passed over in the
    benchmark. Items with equal texts each get a row; an id with several texts gets one for
    each text that occurs. Null texts of documents count as empty and match nothing. The
    benchmark is applied in blocks of ``BLOCK_CHARS``.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc_id"), text_of("text").alias("text"))
    schema = f"doc_id {id_type}, item_id long, edits int"
    spark = docs.sparkSession
    found = spark.createDataFrame([], schema)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    for block in _blocks(items.orderBy("text", "item_id")):
        shared = spark.sparkContext.broadcast((block, error_share, min_chars))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block, share, least = shared.value
            matcher, ids = Matcher(list(block), share, least), list(block.values())
            for batch in batches:
                rows, items, edits = [], [], []
                for i, text in enumerate(batch.column("text")):
                    for item, n in matcher.matches(normal(text.as_py())).items():
                        rows += [i] * len(ids[item])
                        items += ids[item]
                        edits += [n] * len(ids[item])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(rows, pa.int64())),
                        pa.array(items, pa.int64()),
                        pa.array(edits, pa.int32()),
                    ],
                    ["doc_id", "item_id", "edits"],
                )

        found = found.union(rows.mapInArrow(search, schema))
    return found
