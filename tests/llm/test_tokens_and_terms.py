import hashlib
import os
import random
import re
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tickvol.llm.byte_pairs import TreeCoder, decode, decode_texts, encode_texts, read_ranks, token_report
from tickvol.llm.divergence import source_divergence
from tickvol.llm.queries import SOURCE_DIVERGENCE_SQL
from tickvol.llm.spelling import spelling_variants, word_counts

# Made-up pieces of text that split or merge with what comes before and after them.
PIECES = "a b s t 's 're 'll ' \n ! ... 1 23 é ß я п 我 喜 。 😀 the ing aaaa ́ \x1c \x85 ᲊ".split(" ") + [" ", "  ", "　"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_joined_halves_equal_encoding_at_once(ranks):
    rng = random.Random(1)
    coders = [TreeCoder(ranks, leaf) for leaf in (1, 5, 16)]
    for _ in range(4000):
        some = rng.sample(PIECES, rng.randint(1, len(PIECES)))
        text = "".join(rng.choices(some, k=rng.choice((3, 12, 60))))
        plain = coders[0].plain.encode_ordinary(text)
        assert all(c.encode(text) == plain for c in coders), text
        assert decode(plain, coders[1].bytes, leaf=5) == text.encode()


def test_long_runs_without_a_break_are_encoded(ranks):
    coder, rng = TreeCoder(ranks), random.Random(2)
    runs = ["a" * 30_000, " " * 9_000, "'s" * 5_000, "9" * 9_000, "我" * 9_000, "".join(rng.choices("abcdefg", k=50_000))]
    for text in runs:
        assert coder.encode(text) == coder.plain.encode_ordinary(text)


def test_token_report_covers_odd_rows(spark, docs_of, ranks, prose):
    rows = [(1, None), (2, ""), (3, prose(5000)), (3, prose(3)), (4, "don't  stop\n"), (4, "don't  stop\n"), (None, "x")]
    found = token_report(docs_of(rows), ranks).collect()
    plain = TreeCoder(ranks).plain
    expected = []
    for i, text in rows:
        ids = plain.encode_ordinary(text or "")
        digests = [hashlib.sha256(b).hexdigest() for b in (",".join(map(str, ids)).encode(), (text or "").encode())]
        expected.append((i, len(ids), *digests))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert token_report(docs_of([]), ranks).count() == 0
    coded = encode_texts(docs_of([(1, "ab")]), ranks).withColumn("token_ids", F.lit(None).cast("array<int>"))
    assert decode_texts(coded, ranks).first().decoded == b""


@pytest.mark.parametrize("digests", [None, 7])
def test_divergence_matches_sql(spark, prose, digests):
    """With 7 digests nearly all terms share theirs with others."""
    rng = random.Random(3)
    rows = [
        (i, f"{prose(20)} Ünder_way {rng.choice('xyz')}{i % 9}", rng.choice(("en", "de", None)), rng.choice("abc"))
        for i in range(200)
    ]
    rows += [(900, None, "en", None), (901, "few words", "fr", "a"), (902, "", "fr", "b"), (903, prose(9), "", "q")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("term", F.lit(1))
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    digest = None if digests is None else F.pmod(F.xxhash64("term"), F.lit(digests))
    found = source_divergence(docs, digest=digest)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(con.sql(SOURCE_DIVERGENCE_SQL).fetchall())
    assert source_divergence(docs.limit(0)).count() == 0


def test_counted_words_hold_slips(spark, docs_of, prose):
    rows = [(i, f"{prose(50)} Größe×ÀB naïveŁx") for i in range(60)] + [(7, None), (8, ""), (None, "Straßen " * 9)]
    words = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            words[run if h % 11 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    found = word_counts(docs_of(rows), min_letters=4, min_count=3, slip_rate=11)
    assert dict(map(tuple, found.collect())) == {w: n for w, n in words.items() if len(w) >= 4 and n >= 3}


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))): rng.choice((1, 2, 5, 25, 130, 700)) for _ in range(200)}
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    forms = {}
    for word, n in words.items():
        others = sorted((-words[v], v) for v in words if near(word, v))
        forms[word] = others[0][1] if others and -others[0][0] >= 5 * n else None
        r = found[word]
        assert (r.n, r.n_near, r.form) == (n, len(others), forms[word])
        assert r.form_n == (words[r.form] if r.form else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert len(found) == len(words)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
