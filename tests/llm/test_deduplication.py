import hashlib
import random

import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from tickvol.llm import exact_dedup
from tickvol.llm.components import connected_components
from tickvol.llm.exact_dedup import CuckooIndex, exact_copies, live_digests
from tickvol.llm.simhash import near_copies


def test_index_follows_insertions_and_deletions_through_resizing():
    index, live, rng = CuckooIndex(buckets=2), {}, random.Random(3)
    keys = [hashlib.sha256(b"%d" % i).digest() for i in range(3000)]
    for step in range(12000):
        key = rng.choice(keys)
        if rng.random() < 0.3:
            assert index.delete(key) == (key in live)
            live.pop(key, None)
        else:
            index.insert(key, step, 1)
            live[key] = (step, live.get(key, (0, 0))[1] + 1)
    assert index.mask > 1 and len(index.keys) <= 32 * len(keys)  # places are used again
    found = {k: (t, n) for part in index.live() for k, t, n in zip(*part.values(), strict=True)}
    assert found == live and all((k in index) == (k in live) for k in keys)


def test_copies_match_brute_force(spark, docs_of):
    rows = [(i, random.Random(i % 7).choice(["a b", "A b", "É", "é", "", None, "x" * 100_000])) for i in range(200)]
    rows += [(None, "a b"), (None, "alone"), (500, "one"), (500, "one")]
    want = {}
    for i, t in rows:
        want.setdefault("".join(c.lower() if c.isascii() else c for c in t or ""), []).append(i)
    found = exact_copies(docs_of(rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = next(t for t in want if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        keep = max((i for i in want[text] if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(want[text]), r.doc_id == keep)
    assert exact_copies(docs_of([])).count() == 0


def test_stored_index_takes_changes(spark):
    keys = [hashlib.sha256(b"%d" % i).digest() for i in range(4)]
    schema = "digest binary, keep_id long, group_size long"
    stored = spark.createDataFrame([(keys[0], 1, 1), (keys[1], 2, 1), (keys[2], 3, 2)], schema)
    added = spark.createDataFrame([(keys[1], 9, 1), (keys[2], 8, 1), (keys[3], 7, 1), (keys[3], 6, 1)], schema)
    removed = spark.createDataFrame([(keys[0],), (keys[2],)], "digest binary")
    found = {bytes(r[0]): (r[1], r[2]) for r in live_digests(added, stored, removed).collect()}
    assert found == {keys[1]: (9, 2), keys[2]: (8, 1), keys[3]: (7, 2)}


def test_components_of_a_long_chain(spark):
    chain = [(i + 1, i) for i in range(300)] + [(1001, 1000), (1002, 1000)]
    random.Random(1).shuffle(chain)
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 301)} | {1001: 1000, 1002: 1000}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(spark, docs_of, prose):
    base = [prose(400) for _ in range(6)]
    rows = [(i, f"{base[i % 6]} {prose(i % 4)}") for i in range(60)]
    rows += [(100, None), (101, " \n"), (102, "One two"), (103, "one TWO"), (104, base[0])]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = near_copies(docs_of(rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints
    }
    assert len(set(group.values())) < len({p for p in prints.values()})
    assert near_copies(docs_of([])).count() == 0
    with pytest.raises(ValueError):
        near_copies(docs_of([]), max_bits=3)


def test_pipeline_finds_exact_copies_by_the_index(spark, docs_of, monkeypatch):
    asked, index = [], exact_dedup.live_digests
    monkeypatch.setattr(exact_dedup, "live_digests", lambda *a, **k: asked.append(a) or index(*a, **k))
    # Made-up rows: copies but for case, equal ids, null ids and no text.
    rows = [(1, "a b"), (9, "A b"), (9, "a B"), (None, "a b"), (None, "x"), (None, "X"), (2, None), (3, ""), (4, "É"), (5, "é")]
    kept = corpus_pipeline.drop_exact_copies(spark, docs_of(rows), "").collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept) == [(0, "x"), (3, ""), (4, "é"), (5, "é"), (9, "a b")]
    assert asked
