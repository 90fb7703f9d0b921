"""Spelling variants of words, found by permuterm rotations.

A word is marked with an end sign and rotated to every start. Rotated so that one letter comes
last, two words that differ in that letter alone share all that goes before it; and a word that
lacks the letter is, in one of its own rotations, exactly that shared part. So all rotations
are sorted by what they hold besides the last letter, and near words lie side by side. A group
holds at most one word for each letter of the alphabet and the one without, however large the
vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvol.llm.common import bytes_of
from tickvol.session import checkpointed

RUNS = re.compile("[A-Za-zÀ-ÿ]+")
END = "$"  # a sign that no word holds
HELD_WORDS = 500_000  # words that a task counts before it sends them on


def typed(run: str, number: int, slip_rate: int) -> str:
    """The run, or in one case of ``slip_rate`` the run with a letter left out, as ``number``
    decides."""
    if number % slip_rate:
        return run
    at = number % len(run)
    return run[:at] + run[at + 1 :]


def word_counts(
    docs: DataFrame,
    min_letters: int = 6,
    min_count: int = 5,
    slip_rate: int = 199,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(``word``, ``n``): words of Latin letters, A-Z lower-cased, with how often they occur.

    So that the variants hold typing errors at a known rate, one run of letters in
    ``slip_rate`` loses a letter before it is counted, chosen by the CRC-32 of
    ``<id>:<run>``. Null texts have no words; null ids count as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())}
            )

        for batch in batches:
            for name, text in zip(*(batch.column(c).to_pylist() for c in ("id", "text")), strict=True):
                start = crc32(f"{name}:".encode())
                for run, n in Counter(RUNS.findall(text.lower().decode())).items():  # bytes: A-Z only
                    word = typed(run, crc32(run.encode(), start), slip_rate)
                    if len(word) >= min_letters:
                        held[word] += n
                if len(held) >= HELD_WORDS:
                    yield sent()
                    held.clear()
        yield sent()

    name = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    rows = docs.select(name.alias("id"), bytes_of(text_column).alias("text"))
    words = rows.mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """Every rotation of the marked word, in two parts: what it shares with near words
    (``key``) and whether its last letter was taken off (``cut``).

    A letter that equals the one before it is not taken off to meet shorter words, since
    leaving out either gives the same word; ``doubled`` marks it."""
    marked = F.concat(word, F.lit(END))
    size = F.length(marked)

    def turned(at: Column, cut: int) -> Column:  # the letters after ``at``, then those up to it
        return F.concat(F.substr(marked, at + 1), F.substr(marked, F.lit(1), at - cut))

    whole = F.transform(
        F.sequence(F.lit(1), size),
        lambda at: F.struct(turned(at, 0).alias("key"), F.lit(False).alias("cut"), F.lit(False).alias("doubled")),
    )
    without = F.transform(
        F.sequence(F.lit(1), size - 1),
        lambda at: F.struct(
            turned(at, 1).alias("key"),
            F.lit(True).alias("cut"),
            ((at > 1) & (F.substr(marked, at, F.lit(1)) == F.substr(marked, at - 1, F.lit(1)))).alias("doubled"),
        ),
    )
    return F.concat(whole, without)


def near_words(words: DataFrame) -> DataFrame:
    """Of every word in ``words`` (``word`` unique, ``n``) that has near words: their number
    (``n_near``) and the most frequent one (``near``, ``near_n``; the first in code-point order
    among equals). Words are near if one letter is inserted, left out or replaced between
    them."""
    # The least struct is the best word: the largest n, then the first in order.
    own = F.struct((-F.col("n")).alias("minus_n"), "word")
    rows = words.select(own.alias("own"), F.explode(_rotations(F.col("word"))).alias("r")).select("own", "r.*")
    group = Window.partitionBy("key").orderBy("own").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_length = F.when(F.col("cut"), F.col("own"))
    longer = F.when(F.col("cut") & ~F.col("doubled"), F.col("own"))
    shorter = F.when(~F.col("cut"), F.col("own"))
    scanned = rows.select(
        "*",
        F.count(F.lit(1)).over(group).alias("members"),
        F.count(same_length).over(group).alias("n_same"),
        F.first(same_length, ignorenulls=True).over(group).alias("same"),
        F.nth_value(same_length, 2, ignoreNulls=True).over(group).alias("next_same"),
        F.count(longer).over(group).alias("n_longer"),
        F.first(longer, ignorenulls=True).over(group).alias("longer"),
        F.first(shorter, ignorenulls=True).over(group).alias("shorter"),
    ).where("members > 1")
    other = F.when(F.col("same") == F.col("own"), F.col("next_same")).otherwise(F.col("same"))
    found = scanned.select(
        F.col("own.word").alias("word"),
        F.when(~F.col("cut"), F.col("n_longer"))
        .otherwise(F.col("n_same") - 1 + (F.col("shorter").isNotNull() & ~F.col("doubled")).cast("int"))
        .alias("n_near"),
        F.when(~F.col("cut"), F.col("longer"))
        .when(F.col("doubled"), other)
        .otherwise(F.least(other, "shorter"))
        .alias("best"),
    ).where("n_near > 0")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.minus_n")).alias("near_n")
    )


def _roots(forms: DataFrame, ratio: int) -> DataFrame:
    """(``word``, ``root``) for rows (``word``, ``form``, ``form_n``): the last word that forms lead
    to. Each form is ``ratio`` times as frequent as its word, so chains are short, and every
    join doubles the steps that are taken."""
    top = forms.agg(F.max("form_n")).first()[0] or 0
    steps = 0
    while ratio ** (steps + 1) <= top:
        steps += 1
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(0, steps - 1).bit_length()):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """For every word of ``words`` (``word`` unique, ``n``), the common form that it is a variant
    of: its most frequent near word, if that is at least ``ratio`` times as frequent.

    ``root`` is the word that forms lead to in the end, the word itself if it has none;
    ``n_near`` counts its near words and ``form_n`` is the form's ``n``. An empty table gives
    an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms lead to an end")
    spark = words.sparkSession
    words = checkpointed(spark, words.select("word", "n"))
    counts = F.coalesce("n_near", F.lit(0).cast("long"))
    is_form = F.col("near_n") >= ratio * F.col("n")
    judged = checkpointed(
        spark,
        words.join(near_words(words), "word", "left").select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            counts.alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
    )
    roots = _roots(judged.where("form is not null"), ratio)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
