"""Secrets in documents, found with a trigram inverted index.

From each rule's regular expression follows a Boolean query over trigrams that every match
must contain. Each task indexes its texts by the trigrams that the rules ask for, answers
the queries by intersecting and uniting posting lists, and runs a rule only on the texts
that remain. A rule without mandatory trigrams runs on all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.llm.common import bytes_of, steps

MAX_STRINGS = 64  # alternatives that are followed before a part counts as unknown


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


#: The basic kinds, and after them tokens with fixed prefixes of common services and keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _strings(parsed) -> list[str]:
    """Alternatives for what a parsed pattern matches, each a string in which NUL stands for
    anything; a single NUL if there are too many."""
    found = [""]
    for op, arg in parsed:
        if op is sre.LITERAL:
            part = [chr(arg)]
        elif op is sre.IN and all(k is sre.LITERAL for k, _ in arg) and len(arg) <= 8:
            part = [chr(v) for _, v in arg]
        elif op is sre.SUBPATTERN:
            part = _strings(arg[3])
        elif op is sre.BRANCH:
            part = [s for branch in arg[1] for s in _strings(branch)]
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[1] == 1:
            part = [*([""] if arg[0] == 0 else []), *_strings(arg[2])]
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[0]:
            part = [s + "\0" for s in _strings(arg[2])]
        else:
            part = ["\0"]
        if len(found) * len(part) > MAX_STRINGS:
            part = ["\0"]
        found = [a + b for a, b in product(found, part)]
    return found


def trigram_query(rule: Rule) -> list[frozenset[bytes]] | None:
    """Sets of lower-case trigrams of which at least one is whole in any text that the rule
    matches; None if the rule has no mandatory trigrams."""
    sets = set()
    for text in _strings(sre_parser.parse(rule.pattern)):
        runs = [run.lower().encode() for run in text.split("\0")]
        grams = frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2))
        if not grams:
            return None
        sets.add(grams)
    return sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


class TrigramIndex:
    """Posting lists of the wanted trigrams over a batch of lower-cased texts."""

    def __init__(self, texts: list[bytes], wanted: np.ndarray):
        joined = np.frombuffer(b"\0\0\0".join(texts) + b"\0\0\0", np.uint8).astype(np.int32)
        codes = joined[:-2] << 16 | joined[1:-1] << 8 | joined[2:]
        at = np.flatnonzero(wanted[codes])
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 3)
        pairs = np.unique(codes[at].astype(np.int64) << 32 | np.searchsorted(ends, at, "right"))
        grams, self.rows = pairs >> 32, pairs & 0xFFFFFFFF
        names, starts = np.unique(grams, return_index=True)
        self.lists = dict(zip(names.tolist(), np.split(self.rows, starts[1:]), strict=False))

    def answer(self, query: list[frozenset[bytes]]) -> np.ndarray:
        none = np.zeros(0, np.int64)
        found = [none]
        for grams in query:
            lists = sorted((self.lists.get(int.from_bytes(g), none) for g in grams), key=len)
            rows = lists[0]
            for other in lists[1:]:
                rows = np.intersect1d(rows, other, assume_unique=True)
            found.append(rows)
        return np.unique(np.concatenate(found))


def find_secrets(
    docs: DataFrame,
    rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of (``kind``, ``start``,
    ``end``) in code points, end exclusive, by start and then in the order of the rules.

    A rule's matches are the leftmost ones that don't overlap; those that are too short are
    dropped afterwards. Null and empty texts have an empty array.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    queries = [trigram_query(r) for r in rules]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [r.compiled() for r in rules]
        wanted = np.zeros(1 << 24, bool)
        for gram in {g for q in queries if q for s in q for g in s}:
            wanted[int.from_bytes(gram)] = True
        for batch in steps(batches, "text"):
            raw = batch.column("text").to_pylist()
            texts = [t.decode("utf-8", "replace") for t in raw]
            index = TrigramIndex([t.lower() for t in raw], wanted)
            found: list[list] = [[] for _ in texts]
            for n, (rule, query, pattern) in enumerate(zip(rules, queries, patterns, strict=True)):
                for i in range(len(texts)) if query is None else index.answer(query).tolist():
                    for m in pattern.finditer(texts[i]):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[i].append((m.start(), n, m.end()))
            rows = [
                [{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in sorted(spans)]
                for spans in found
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, pa.list_(span))], ["doc_id", "secrets"]
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), bytes_of(text_column).alias("text"))
    schema = f"doc_id {id_type}, secrets array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(search, schema)


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets per document as text: counts of the basic kinds, a digest of their places, and
    all places as ``kind:start:end``, joined by commas."""
    base = [r.kind for r in BASE_RULES]

    def written(spans: Column) -> Column:
        one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(one, ",")

    def of(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(kinds))

    counts = [F.size(of([k])).cast("long").alias(f"n_{k}") for k in base]
    return find_secrets(docs).select(
        "doc_id",
        *counts,
        F.sha2(written(of(base)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
