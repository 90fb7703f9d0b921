"""Toxicity of texts by a small convolutional network.

Each word's embedding is the sum of two, found by a hash of the whole word and by one of its
first letters, so that inflected forms share what is learned. Filters of several widths slide
over the words, each keeps its strongest response in the text, and a logistic layer turns
these into a score. The network learns from every labelled row: it takes its first shape from a
few thousand of them, then each task improves it on its own rows, and what the tasks change is
averaged, twice over. Languages differ in how high their harmless texts score, so each predicted language has
its own threshold, and scores are shifted so that 0.5 stands for it.
"""

from __future__ import annotations

import copy
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tickvol.llm.common import STEP_BYTES, fold, text_of
from tickvol.llm.language import LanguageModel, fit_languages

FOLDS, HELD_OUT = 5, 0
BUCKETS = 1 << 20  # hashed words; only those seen often enough in training have an embedding
STEM_BYTES = 4
SETTLED = 0.03  # texts whose error is smaller don't move the network
WIDTHS = (1, 2, 3)
STEP_TEXTS = 256  # texts whose errors are found at once when a task improves the network
PASSES = 2  # over all rows; in one, a word that each task sees in few texts moves too little
BROADCAST_LABELS = 2_000_000  # as many go to the texts; for more, texts are shuffled
BINS = 64  # per unit of logit, in which texts are counted to set thresholds
_TABLE = bytes(
    32 if chr(i) in string.punctuation or i < 32 else i + 32 if 65 <= i <= 90 else i for i in range(256)
)


@dataclass
class Encoded:
    """Texts as places in a list of distinct words. Every text ends in empty words, so that
    the widest filter fits."""

    ids: np.ndarray  # hashed words and, in a second row, hashed stems
    places: np.ndarray
    starts: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Hashed words and stems of each text by itself, in two rows."""
        ends = np.append(self.starts[1:], len(self.places))
        return [self.ids[:, self.places[a:b]] for a, b in zip(self.starts, ends, strict=True)]


def encode(texts: list[str]) -> Encoded:
    """Hash the words of texts; ASCII punctuation and case don't count."""
    pad = [b""] * max(WIDTHS)
    words = [t.encode("utf-8", "replace").translate(_TABLE).split() + pad for t in texts]
    flat = [w for text in words for w in text]
    index = {w: i for i, w in enumerate(dict.fromkeys(flat))}
    ids = np.array([[xxh32_intdigest(w) for w in index], [xxh32_intdigest(w[:STEM_BYTES], 1) for w in index]])
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    places = np.fromiter(map(index.__getitem__, flat), np.int32, len(flat))
    return Encoded((ids & (BUCKETS - 1)).astype(np.uint32), places, np.cumsum(lengths) - lengths)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def class_weights(toxic: float) -> np.ndarray:
    """Weights of harmless and of toxic texts that make both classes count alike, given the share
    of toxic ones."""
    return np.array([0.5 / (1 - toxic), 0.5 / toxic])


def _slices(texts: list[str], most: int = 2000) -> Iterator[slice]:
    """Neighbouring texts that fit one step."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > STEP_BYTES or i - start == most):
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


@dataclass
class ConvolutionalClassifier:
    """``known`` lists the hashed words and stems with an embedding; row 0 stands for all others and
    stays zero."""

    known: np.ndarray
    dims: int = 16
    filters: int = 12
    seed: int = 7
    embeddings: np.ndarray = field(init=False)
    weights: dict[int, np.ndarray] = field(init=False)
    bias: dict[int, np.ndarray] = field(init=False)
    out: np.ndarray = field(init=False)
    offset: np.ndarray = field(init=False)
    sizes: dict = field(init=False)  # sums of squared steps, by which later steps shrink

    def __post_init__(self) -> None:
        self.known = self.known[~np.isin(self.known, encode([""]).ids)]
        rng = np.random.default_rng(self.seed)
        self.embeddings = rng.normal(0, 0.3, (len(self.known) + 1, self.dims)).astype(np.float32)
        self.embeddings[0] = 0
        scale = {w: (2 / (w * self.dims)) ** 0.5 for w in WIDTHS}
        self.weights = {w: rng.normal(0, scale[w], (w, self.dims, self.filters)).astype(np.float32) for w in WIDTHS}
        self.bias = {w: np.zeros(self.filters, np.float32) for w in WIDTHS}
        self.out = rng.normal(0, 0.1, len(WIDTHS) * self.filters).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        shapes = {"e": len(self.embeddings), "o": len(self.out)} | {w: self.weights[w].shape for w in WIDTHS}
        self.sizes = {k: np.full(shape, 1e-2, np.float32) for k, shape in shapes.items()}

    def _parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings, self.out, self.offset, *self.weights.values(), *self.bias.values(), *self.sizes.values()
        ]

    def flat(self) -> np.ndarray:
        """All that training changes, in one row."""
        return np.concatenate([p.ravel() for p in self._parameters()])

    def move(self, by: np.ndarray) -> None:
        """Add ``by`` to ``flat``."""
        start = 0
        for p in self._parameters():
            p += by[start : start + p.size].reshape(p.shape)
            start += p.size

    def rows(self, ids: np.ndarray) -> np.ndarray:
        """Embedding rows of hashed words and stems."""
        at = np.minimum(np.searchsorted(self.known, ids), max(len(self.known) - 1, 0))
        return np.where(self.known[at] == ids, at + 1, 0).astype(np.int32) if len(self.known) else np.zeros(ids.shape, np.int32)

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response of each filter, where it was, and the word vectors."""
        vectors = self.embeddings[rows].sum(axis=0)
        tops, places = [], []
        for w in WIDTHS:
            n = rows.shape[1] - w + 1
            x = sum(vectors[j : j + n] @ self.weights[w][j] for j in range(w)) + self.bias[w]
            places.append(x.argmax(axis=0))
            tops.append(x.max(axis=0))
        return np.maximum(np.concatenate(tops), 0), np.concatenate(places), vectors

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6) -> None:
        """Stochastic gradient descent with AdaGrad steps, classes weighted alike."""
        if not len(texts) or labels.min() == labels.max():
            return
        rng = np.random.default_rng(self.seed)
        weight = class_weights(labels.mean())[labels.astype(int)]
        padded = [self.rows(t) for t in texts]
        for _ in range(epochs):
            for i in rng.permutation(len(texts)):
                self._learn(padded[i], labels[i], weight[i])

    def improve(self, texts: list[str], labels: np.ndarray, weight: np.ndarray) -> None:
        """One pass over further texts; those that are settled cost no more than their score."""
        encoded = encode(texts)
        far = np.abs(weight * (_sigmoid(self.logits(encoded)) - labels)) >= SETTLED
        ends = np.append(encoded.starts[1:], len(encoded.places))
        for i in np.flatnonzero(far):
            ids = encoded.ids[:, encoded.places[encoded.starts[i] : ends[i]]]
            self._learn(self.rows(ids), labels[i], weight[i])

    def _learn(self, rows: np.ndarray, label: float, weight: float, rate: float = 0.05) -> None:
        top, place, vectors = self._pooled(rows)
        error = weight * (_sigmoid(top @ self.out + self.offset[0]) - label)
        if abs(error) < SETTLED:
            return
        sizes = self.sizes
        back = error * self.out * (top > 0)
        step = error * top + 1e-4 * self.out
        sizes["o"] += step**2
        self.out -= rate * step / np.sqrt(sizes["o"])
        self.offset -= rate * 0.2 * error
        for n, w in enumerate(WIDTHS):
            own = slice(n * self.filters, (n + 1) * self.filters)
            b, at = back[own], place[own]
            if not b.any():
                continue
            for j in range(w):
                grad = vectors[at + j].T * b
                moved = np.tile((self.weights[w][j] * b).T, (2, 1))
                words = rows[:, at + j].ravel()
                sizes[w][j] += grad**2
                self.weights[w][j] -= rate * grad / np.sqrt(sizes[w][j])
                np.add.at(sizes["e"], words, (moved**2).mean(axis=1))
                np.subtract.at(self.embeddings, words, rate * moved / np.sqrt(sizes["e"][words])[:, None])
            self.bias[w] -= rate * 0.2 * b
        self.embeddings[0] = 0

    def logits(self, texts: Encoded) -> np.ndarray:
        """Of all texts at once: what a word adds to each response is computed once per
        distinct word."""
        if not len(texts.starts):
            return np.zeros(0)
        vectors = self.embeddings[self.rows(texts.ids)].sum(axis=0)
        ends = np.append(texts.starts[1:], len(texts.places))
        tops = []
        for w in WIDTHS:
            shares = [(vectors @ self.weights[w][j]).astype(np.float32) for j in range(w)]
            x = shares[0][texts.places]
            for j in range(1, w):
                x[:-j] += shares[j][texts.places[j:]]
                x[ends - j] = -np.inf  # this window would reach into the next text
            tops.append(np.maximum.reduceat(x, texts.starts, axis=0) + self.bias[w])
        return np.maximum(np.concatenate(tops, axis=1), 0) @ self.out + self.offset[0]


@dataclass
class ToxicityModel:
    network: ConvolutionalClassifier
    languages: LanguageModel
    thresholds: dict[str, float]  # logits
    threshold: float

    def scores(self, texts: list[str]) -> np.ndarray:
        out = [np.zeros(0)]
        for own in _slices(texts):
            names, logits = self.judged(texts[own])
            limits = np.array([self.thresholds.get(n, self.threshold) for n in names])
            out.append(_sigmoid(logits - limits))
        return np.concatenate(out)

    def judged(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Predicted language and logit of each text."""
        return self.languages.nearest(texts)[0], self.network.logits(encode(texts))


def best_threshold(bins: pd.DataFrame) -> float:
    """Middle of the gap that gives the best F1, from neighbouring logits counted together: ``n``
    texts, ``toxic`` ones among them, and the ``least`` and ``most`` logit."""
    bins = bins.sort_values("most", ascending=False)
    hits = bins["toxic"].cumsum()
    at = int((2 * hits / (bins["n"].cumsum() + bins["toxic"].sum())).to_numpy().argmax())
    least = bins["least"].iloc[at]
    after = bins["most"].iloc[at + 1] if at + 1 < len(bins) else least - 1
    return float((least + after) / 2)


def common_words(rows: DataFrame, least: int = 3) -> np.ndarray:
    """Hashed words and stems, ascending, that at least so many texts have."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in _slices(texts):
                for ids in encode(texts[part]).each():
                    seen[np.unique(ids)] += 1
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"id": found, "n": seen[found]})

    counts = rows.select("text").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.sort(counts.where(F.col("n") >= least).select("id").toPandas()["id"].to_numpy(np.uint32))


def shape(network: ConvolutionalClassifier, rows: DataFrame) -> None:
    """Train a new network in several passes over few labelled rows."""

    @F.pandas_udf("binary")
    def prepared(texts: pd.Series) -> pd.Series:
        return pd.Series([encode([t]).each()[0].tobytes() for t in texts], dtype=object)

    found = rows.select("doc_id", "toxic", prepared("text").alias("ids")).toPandas().sort_values("doc_id")
    network.fit([np.frombuffer(b, np.uint32).reshape(2, -1) for b in found["ids"]], found["toxic"].to_numpy(float))


def improve(network: ConvolutionalClassifier, rows: DataFrame, weights: np.ndarray) -> None:
    """One pass over all ``rows``. Each task starts from the same network and learns from its own
    rows; a parameter then moves by the mean over the tasks that moved it."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = copy.deepcopy(network)
        for batch in batches:
            texts, toxic = batch["text"].tolist(), batch["toxic"].to_numpy(int)
            for part in _slices(texts, STEP_TEXTS):
                own.improve(texts[part], toxic[part], weights[toxic[part]])
        by = own.flat() - network.flat()
        places = np.flatnonzero(by).astype(np.int32)
        yield pd.DataFrame({"place": places, "by": by[places]})

    moves = rows.select("text", "toxic").mapInPandas(learn, "place int, by float")
    moves = moves.groupBy("place").agg(F.avg("by").cast("float").alias("by")).toArrow()
    by = np.zeros_like(network.flat())
    by[moves["place"].to_numpy()] = moves["by"].to_numpy()
    network.move(by)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, first_rows: int = 8000, min_toxic: int = 30
) -> ToxicityModel:
    """Learn from all labelled rows. The network takes its first shape from about ``first_rows`` of
    them, chosen by a hash of the id, and is improved on all. A quarter of the rows is kept out
    of that and sets the thresholds; a language with fewer than ``min_toxic`` toxic texts there uses
    the common one. Without labels of both kinds all texts score 0.5 or less.
    """
    languages = fit_languages(docs)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    few = known.count() <= BROADCAST_LABELS
    rows = docs.join(F.broadcast(known) if few else known, "doc_id")
    rows = rows.select("doc_id", "toxic", text_of("text").alias("text"))
    if few:
        return _fitted(rows, languages, first_rows, min_toxic)
    rows = rows.persist(StorageLevel.DISK_ONLY)  # each step reads them, but texts are shuffled once
    try:
        return _fitted(rows, languages, first_rows, min_toxic)
    finally:
        rows.unpersist()


def _fitted(rows: DataFrame, languages: LanguageModel, first_rows: int, min_toxic: int) -> ToxicityModel:
    n, toxic = rows.agg(F.count("*"), F.avg("toxic")).first()
    if not n or toxic in (0, 1):
        return ToxicityModel(ConvolutionalClassifier(np.zeros(0, np.uint32)), languages, {}, 1e9)
    check = F.pmod(F.xxhash64(F.lit("thresholds"), "doc_id"), F.lit(4)) == 0
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    network = ConvolutionalClassifier(common_words(rows))
    shape(network, rows.where(~check & (draw < first_rows / n)))
    for _ in range(PASSES if n > first_rows else 0):
        improve(network, rows.where(~check), class_weights(toxic))
    model = ToxicityModel(network, languages, {}, 0.0)

    @F.pandas_udf("lang string, logit double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        values = texts.tolist()
        parts = [pd.DataFrame(dict(zip(("lang", "logit"), model.judged(values[own]), strict=True))) for own in _slices(values)]
        return pd.concat(parts) if parts else pd.DataFrame({"lang": [], "logit": []})

    bins = (
        rows.where(check).select("toxic", judged("text").alias("j")).select("toxic", "j.*")
        .groupBy("lang", F.floor(F.col("logit") * BINS).alias("bin"))
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"), F.min("logit").alias("least"), F.max("logit").alias("most"))
        .toPandas()
    )
    if bins["toxic"].sum():
        common = bins.groupby("bin").agg({"n": "sum", "toxic": "sum", "least": "min", "most": "max"})
        model.threshold = best_threshold(common)
    model.thresholds = {k: best_threshold(own) for k, own in bins.groupby("lang") if own["toxic"].sum() >= min_toxic}
    return model


def toxicity_of(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of a text column without nulls; 0.5 is the threshold."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()), dtype=float)

    return score(text)


def rate_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five.

    Null texts count as empty; texts without known words get the network's resting score.
    An empty table gives an empty result.
    """
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(model, text_of("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
