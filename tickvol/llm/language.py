"""Language identification by nearest centroid.

A text becomes a vector of hashed letter pairs and triples, weighted by TF-IDF and scaled to
length 1. Each language has several centroids, so that styles within a language can differ. They
are placed by clustering a few texts and then moved by all training texts, which also set the
weights. The nearest centroid by cosine names the language. A
text that is farther from it than texts of that language and length are is rejected; how far
those are is learned from labelled texts that the centroids have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.llm.common import STEP_BYTES, fold, text_of

DIMS = 4096
UNKNOWN = "und"
FOLDS, HELD_OUT = 4, 2
_STEP_ROWS = 500
SIZES = DIMS.bit_length()  # classes of text length, each twice as long as the last
EXCERPT = 4096  # characters, from anywhere in a text, that limits are learned from
MARGIN = 0.6  # of the smallest cosine seen, below which a text is rejected


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def _counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed letter pairs and triples, one row per text. Anything but a letter
    separates words; a text without letters has an all-zero row."""
    joined = "  ".join(t.lower() for t in texts) + "  "
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).copy()
    lengths = np.fromiter((len(t.lower()) + 2 for t in texts), np.int64, len(texts))
    row = np.repeat(np.arange(len(texts)), lengths)
    points[~_letters()[points]] = 32
    gap = points == 32
    a, b, c = points[:-2], points[1:-1], points[2:]
    pairs = a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77)
    triples = pairs * np.uint32(3) + c * np.uint32(0xC2B2AE3D)
    shift = np.uint32(32 - DIMS.bit_length() + 1)
    out = np.zeros(len(texts) * DIMS)
    for codes, keep in ((pairs, ~(gap[:-2] & gap[1:-1])), (triples, ~gap[1:-1])):
        mixed = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> shift
        out += np.bincount(row[:-2][keep] * DIMS + mixed[keep], minlength=len(out))
    return out.reshape(len(texts), DIMS)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12).astype(vectors.dtype)


def _batches(texts: list[str]):
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > STEP_BYTES // 4 or i - start == _STEP_ROWS):
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if texts:
        yield texts[start:]


def _size(counts: np.ndarray) -> np.ndarray:
    """Length class of each text, from its number of different n-grams: repeats tell nothing."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(int).clip(max=SIZES - 1)


@dataclass
class LanguageModel:
    """Centroids with the language of each, the weight of each hashed n-gram, and the least
    cosine of a text by centroid and length class."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    limits: np.ndarray

    def nearest(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine, length class and limit of each text; ``und`` and 0 for a text
        without letters."""
        names, scores, sizes, limits = [], [], [], []
        for part in _batches(texts):
            counts = _counts(part)
            vectors = _scaled(np.log1p(counts) * self.idf)
            sizes.append(_size(counts))
            if not self.languages:
                names += [UNKNOWN] * len(part)
                scores.append(np.zeros(len(part)))
                limits.append(np.ones(len(part)))
                continue
            cosines = vectors @ self.centroids.T
            best = cosines.argmax(axis=1)
            blank = ~vectors.any(axis=1)
            names += [UNKNOWN if no else self.languages[i] for i, no in zip(best, blank, strict=True)]
            scores.append(np.clip(cosines[np.arange(len(part)), best], 0, 1))
            limits.append(self.limits[best, sizes[-1]])
        return names, *(np.concatenate(x) if x else np.zeros(0) for x in (scores, sizes, limits))


def _clustered(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, started from texts that lie far apart."""
    chosen = [_scaled(vectors.mean(axis=0, keepdims=True))[0]]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(vectors[(vectors @ np.array(chosen).T).max(axis=1).argmin()])
    centres = np.array(chosen)
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = _scaled(
            np.array([vectors[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        )
    return centres


def _weights(texts: np.ndarray, having: np.ndarray) -> np.ndarray:
    """Weight of each n-gram, from the number of texts and of those that have it."""
    return (np.log((1 + texts) / (1 + having)) + 1).astype(np.float32)


def refine(model: LanguageModel, rows: DataFrame) -> None:
    """Learn centroids and weights from all ``rows`` of ``text`` and ``lang``. Each text counts for the
    nearest centroid of its own language, and languages weigh alike however many texts they have."""
    names = np.array(model.languages, dtype=object)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, having, sums = np.zeros(len(names)), *np.zeros((2, len(names), DIMS))
        for batch in batches:
            langs, start = batch["lang"].to_numpy(), 0
            for part in _batches(batch["text"].tolist()):
                own = langs[start : start + len(part), None] == names
                start += len(part)
                counts = _counts(part).astype(np.float32)
                logs = np.log1p(counts)
                vectors = logs * model.idf
                lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
                best = np.where(own, vectors @ model.centroids.T, -np.inf).argmax(axis=1)
                chosen = (own & (lengths > 0) & (best[:, None] == np.arange(len(names)))).astype(np.float32)
                texts += chosen.sum(axis=0)
                having += chosen.T @ (counts > 0).astype(np.float32)
                sums += chosen.T @ (logs / np.maximum(lengths, 1e-12))
        centroid, place = np.nonzero(having)
        yield pd.DataFrame({"centroid": centroid, "place": place, "n": having[centroid, place], "x": sums[centroid, place]})
        yield pd.DataFrame({"centroid": np.arange(len(names)), "place": -1, "n": texts, "x": 0.0})

    found = rows.mapInPandas(add_up, "centroid int, place int, n double, x double")
    found = found.groupBy("centroid", "place").agg(F.sum("n").alias("n"), F.sum("x").alias("x")).toPandas()
    texts, having, sums = np.zeros(len(names)), *np.zeros((2, len(names), DIMS))
    whole = found["place"] < 0
    texts[found["centroid"][whole]] = found["n"][whole]
    at = found["centroid"][~whole], found["place"][~whole]
    having[at], sums[at] = found["n"][~whole], found["x"][~whole]
    shares = [having[names == k].sum(axis=0) / max(texts[names == k].sum(), 1) for k in sorted(set(names))]
    model.idf = _weights(texts.sum(), texts.sum() * np.mean(shares, axis=0))
    moved = _scaled(sums * model.idf).astype(np.float32)
    model.centroids = np.where(texts[:, None] > 0, moved, model.centroids)


def _limits(model: LanguageModel, texts: list[str], langs: list[str], default: float) -> np.ndarray:
    """Least cosine by centroid and length class, from excerpts of unseen texts of known
    language; texts that the model takes for another language tell nothing."""
    names = model.nearest(texts)[0]
    right = [t for t, a, b in zip(texts, names, langs, strict=True) if a == b]
    lengths = [int(2 ** (n / 2)) for n in range(4, 2 * EXCERPT.bit_length() - 2)]
    cut = [t[(len(t) - n) * i // 3 :][:n] for t in right for n in lengths if n < len(t) for i in range(4)]
    found, cosines, sizes, _ = model.nearest(right + cut)
    least: dict[str, np.ndarray] = {}
    for name, cosine, size in zip(found, cosines, sizes, strict=True):
        if name != UNKNOWN:
            own = least.setdefault(name, np.full(SIZES, np.inf))
            own[size] = min(own[size], MARGIN * cosine)
    for name, own in least.items():
        seen = np.flatnonzero(np.isfinite(own))
        own[seen[-1] :] = own[seen[-1]]
        own[: seen[0]] = 0
        least[name] = np.minimum.accumulate(own[::-1])[::-1]  # shorter texts lie farther off
    return np.array([least.get(k, np.full(SIZES, default)) for k in model.languages]).reshape(-1, SIZES)


def fit_languages(
    docs: DataFrame,
    sample_rows: int = 2000,
    centroids: int = 3,
    min_cosine: float = 0.1,
    text_column: str = "text",
    lang_column: str = "lang",
    id_column: str = "doc_id",
) -> LanguageModel:
    """Learn from all labelled rows. About ``sample_rows`` of them, chosen by a hash of the id and
    shared out evenly among the languages, show where centroids start; all then move them
    (``refine``). A quarter of the rows is kept out of both, and those among the first rows set each
    language's limits; a language without such texts has the limit ``min_cosine``. Rows without a
    language or without letters are passed over; with none left, every text is rejected."""
    rows = docs.where(F.col(lang_column).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_column).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMS)), np.ones(DIMS), np.zeros((0, SIZES)))
    share = sample_rows / len(sizes)
    rate = F.coalesce(*(F.when(F.col(lang_column) == k, share / n) for k, n in sizes.items()))
    draw = F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(1 << 20)) / (1 << 20)

    @F.pandas_udf("binary")
    def vector(texts: pd.Series) -> pd.Series:
        found = [v.astype(np.float16).tobytes() for p in _batches(texts.tolist()) for v in np.log1p(_counts(p))]
        return pd.Series(found, dtype=object)

    unseen = F.pmod(F.xxhash64(F.lit("limits"), F.col(id_column).cast("string")), F.lit(4)) == 0
    text = text_of(text_column)
    start = F.pmod(F.xxhash64(F.lit("excerpt"), F.col(id_column).cast("string")), F.greatest(F.length(text) - EXCERPT, F.lit(0)) + 1)
    sample = rows.where(draw < rate).select(
        F.col(lang_column).alias("lang"),
        vector(text).alias("v"),
        F.when(unseen, F.substring(text, start.cast("int") + 1, F.lit(EXCERPT))).alias("excerpt"),
    ).toPandas()
    found = np.array([np.frombuffer(v, np.float16) for v in sample["v"]], np.float32).reshape(-1, DIMS)
    filled = found.any(axis=1)
    found, langs = found[filled], sample["lang"].to_numpy()[filled]
    excerpts = sample["excerpt"].to_numpy()[filled]
    seen = np.array([not isinstance(t, str) for t in excerpts], bool)
    for lang in set(langs):
        if not seen[langs == lang].any():
            seen[langs == lang] = True
    tests = [(t, k) for t, k, s in zip(excerpts, langs, seen, strict=True) if not s]
    found, langs = found[seen], langs[seen]
    idf = _weights(len(found), (found > 0).sum(axis=0))
    vectors = _scaled(found * idf)
    names, centres = [], [np.zeros((0, DIMS))]
    for lang in sorted(set(langs)):
        own = _clustered(vectors[langs == lang], centroids)
        names += [lang] * len(own)
        centres.append(own)
    model = LanguageModel(
        names, np.concatenate(centres).astype(np.float32), idf, np.full((len(names), SIZES), min_cosine)
    )
    if names and max(sizes.values()) > share:
        refine(model, rows.where(~unseen).select(text.alias("text"), F.col(lang_column).cast("string").alias("lang")))
    model.limits = _limits(model, [t for t, _ in tests], [k for _, k in tests], min_cosine)
    return model


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected``
    (no letters, or farther than texts of that language and length are) for a text column without nulls."""

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores, _, limits = model.nearest(texts.tolist())
        far = (scores < limits) | (np.array(names, dtype=object) == UNKNOWN)
        return pd.DataFrame({"lang_pred": names, "score": scores.astype(float), "rejected": far.astype(bool)})

    return predict(text)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from the labelled rows of three folds in four.

    Null, empty and letterless texts get ``und``, score 0 and ``rejected``; repeated rows
    are judged alike; texts of any length are judged whole; an empty table gives an empty
    result.
    """
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    model = fit_languages(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language_of(model, text_of("text")).alias("l")
    ).select("doc_id", "held_out", "l.*")
