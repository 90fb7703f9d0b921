import math
import os
import random
from fractions import Fraction

import numpy as np
import pytest

import corpus_pipeline
from tickvol.llm.contamination import Matcher, best_distance, contaminated, normal
from tickvol.llm.mixing import Flow, fill_span, mix_sources, plan_spans


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        above, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (c != d)))
    return min(row)


def whole_distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        above, row = row, [i]
        for j, d in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (c != d)))
    return row[-1]


def test_bit_parallel_distance_matches_the_table_method():
    rng = random.Random(2)
    for _ in range(1500):
        p, t = ("".join(rng.choices("abc", k=rng.randint(*k))) for k in ((1, 12), (0, 20)))
        assert best_distance(p, t, 99) == plain_distance(p, t)


def test_passages_are_found_with_few_edits(spark, docs_of, prose):
    items = [(i, prose(40)) for i in range(5)] + [(7, None), (8, "too short"), (9, "")]
    edited = items[1][1].replace("ka", "kka", 4)
    broken = " ".join(items[2][1].split()[::-1])
    docs = [(1, f"{prose(50)} {items[0][1].upper()}! {prose(9)}"), (2, f"{prose(5)}, {edited}"), (3, broken),
            (4, prose(3000)), (5, None), (6, items[3][1] + ". " + items[4][1]), (6, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in contaminated(docs_of(docs), benchmark).collect()}
    assert found == {(1, 0): 0, (2, 1): 4, (6, 3): 0, (6, 4): 0}
    assert contaminated(docs_of(docs), benchmark.limit(0)).count() == 0
    assert contaminated(docs_of([]), benchmark).count() == 0


def test_short_items_are_found_as_whole_words(spark, docs_of):
    benchmark = spark.createDataFrame([(1, "Who is Ann?"), (2, "水的沸点是多少？")], "item_id long, text string")
    docs = [(1, "So, who is ANN then"), (2, "who is Anna"), (3, "请问水的沸点是多少度"), (4, "who was Ann"), (5, "who is Anna? who is Ann")]
    found = {tuple(r) for r in contaminated(docs_of(docs), benchmark).collect()}
    assert found == {(1, 1, 0), (3, 2, 0), (5, 1, 0)}


def test_short_items_may_have_an_edit(spark, docs_of):
    item = "Which metal melts in a hand"  # 27 characters: one edit
    texts = ["which metal melts in a hand", "So: which metal melt in a hand?", "which metals melts in a hand", "whick metal melts in a hand",
             "xwhich metal melts in a hand", "which metal melts in a handbag", "sandwhich metal melts in a hand", "which metals melt in a hand",
             "which metal melts in a hands which metal melts in a hand"]
    found = contaminated(docs_of(list(enumerate(texts))), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.edits for r in found.collect()} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1, 8: 0}


def test_short_items_match_a_plain_search_over_whole_words():
    rng = random.Random(3)
    for _ in range(300):
        item = " ".join(rng.choices(("aba", "bab", "abba", "ba"), k=7))[:30].strip()
        text = " ".join(rng.choices(("aba", "bab", "abba", "ba"), k=3) + [item, "ba"])
        at = rng.randrange(len(text))
        text = normal(text[:at] + rng.choice(("", "a", " ")) + text[at + rng.randint(0, 1) :])
        borders = [i for i in range(len(text) + 1) if i in (0, len(text)) or " " in text[i - 1 : i + 1]]
        best = min(whole_distance(item, text[a:b]) for a in borders for b in borders if a < b)
        budget = int(len(item) * 0.05)
        assert Matcher([item], 0.05, 40).matches(text).get(0) == (best if best <= budget else None), (item, text)


def test_every_id_and_text_of_the_benchmark_counts(spark, docs_of, prose):
    first, second = prose(30), prose(30)
    benchmark = spark.createDataFrame([(1, first), (1, second), (2, first.upper()), (2, first)], "item_id long, text string")
    found = sorted(tuple(r) for r in contaminated(docs_of([(7, first), (8, second)]), benchmark).collect())
    assert found == [(7, 1, 0), (7, 2, 0), (8, 1, 0)]


def filled(flow, span):
    """Source and number of the run in each slot, with the mix cut into spans."""
    plan = plan_spans(flow, span)
    parts = [fill_span(flow, before, after) for before, after in zip(plan, plan[1:], strict=False)]
    source, run, slot = (np.concatenate(x) for x in zip(*parts, strict=True))
    assert (slot == np.arange(flow.counts.sum())).all()
    assert len(set(zip(source.tolist(), run.tolist(), strict=True))) == len(slot)
    return source, run


MIXES = {
    "even": [(1600 * w, w, 1) for w in (1, 7, 13, 29)],
    "roots": [(2_000_000 // 8, 2_000_000**0.5, 1), (1_000_000 // 8, 1_000_000**0.5, 1)],
    "hosts": [(1_000_000 // 8, 1_000_000**0.5, 1), (200 // 8, 200**0.5, 10_000)],
    "odd": [(3, 5, 1), (50, 2, 2), (17, 0.3, 3), (1, 9, 4)],
}


@pytest.mark.parametrize("name", MIXES)
def test_each_run_lies_between_its_release_and_its_deadline(name):
    """Both from exact fractions: a source gives ``min(count, weight * round)`` runs by any round."""
    kinds = [(count, Fraction(weight), times) for count, weight, times in MIXES[name]]
    flow = Flow(*(np.repeat([k[i] for k in MIXES[name]], [k[2] for k in MIXES[name]]).astype(t) for i, t in ((0, np.int64), (1, float))))
    kind = np.repeat(np.arange(len(kinds)), [k[2] for k in kinds])

    def slot_of(kind, run):
        rounds = run / kinds[kind][1]
        return sum(times * min(count, weight * rounds) for count, weight, times in kinds)

    windows = {}
    for cut, early in ((1 << 30, 0), (10_000, 1)):  # between spans, a run may be one slot's worth early or late
        source, run = filled(flow, cut)
        for slot in [*range(0, len(run), max(1, len(run) // 5000)), *range(max(0, len(run) - 50), len(run))]:
            key = (int(kind[source[slot]]), int(run[slot]))
            if key not in windows:
                windows[key] = math.floor(slot_of(*key)), math.ceil(slot_of(key[0], key[1] + 1))
            release, deadline = windows[key]
            if early:
                release, deadline = math.floor(slot_of(key[0], max(0, key[1] - 1))), math.ceil(slot_of(key[0], key[1] + 2))
            assert release <= slot < deadline


def test_plan_for_many_sources_is_small():
    flow = Flow(np.arange(1, 10_001) * 100, np.arange(1, 10_001) ** 0.5)
    plan = plan_spans(flow, 1 << 24)
    assert len(plan) == -(-flow.counts.sum() // (1 << 24)) + 1 and (np.diff(plan, axis=0) >= 0).all()
    assert (np.diff(plan.sum(axis=1))[:-1] == 1 << 24).all()


def test_mix_keeps_every_row_and_holds_the_weights(spark):
    rows = [(i, "big" if i % 4 else "small", 1) for i in range(4000)] + [(None, None, 1), (7, "big", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, part int")
    mixed = mix_sources(docs, {"big": 3, "small": 2}, block_rows=8).orderBy("mix_position").collect()
    assert sorted(map(str, (r[:3] for r in mixed))) == sorted(map(str, rows))
    assert len({r.mix_position for r in mixed}) == len(rows)
    small = [r.source == "small" for r in mixed if r.source]
    assert all(abs(sum(small[:n]) - 0.4 * n) <= 2 * 8 for n in range(0, 2000, 50))
    assert mix_sources(docs.limit(0)).columns == ["doc_id", "source", "part", "mix_position"]


def test_pipeline_stages_drop_what_they_should(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    result = corpus_pipeline.run(spark, root)
    assert result.columns == [*docs.columns, "mix_position"]
    assert result.count() == result.select("text").distinct().count() > 0.7 * docs.count()
    assert contaminated(result, spark.read.parquet(f"{root}/benchmark.parquet")).count() == 0


def test_stages_take_odd_rows_and_empty_tables(spark, docs_of, prose, tmp_path):
    first, second = prose(80), prose(80)
    spark.createDataFrame([(1, prose(40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = docs_of([(1, first), (1, first), (2, None), (3, ""), (None, second)])
    kept = {
        name: sorted((r.doc_id or 0 for r in stage(spark, docs, str(tmp_path)).collect()))
        for name, stage in corpus_pipeline.STAGES
    }
    assert kept == {
        "language": [0, 1, 1],
        "exact copies": [0, 1, 3],
        "near copies": [0, 1, 2],
        "benchmark passages": [0, 1, 1, 2, 3],
        "mix": [0, 1, 1, 2, 3],
    }
    assert all(stage(spark, docs_of([]), str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_copies_are_dropped_by_row_and_not_by_id(spark, docs_of, prose):
    first, second, third = prose(80), prose(80), prose(80)
    docs = docs_of([(1, first), (1, second), (2, first), (3, third), (3, third), (None, third), (0, second)])
    stages = dict(corpus_pipeline.STAGES)
    for name, kept in (("exact copies", [(1, second), (2, first), (3, third)]), ("near copies", [(0, second), (1, first), (3, third)])):
        assert sorted((r.doc_id, r.text) for r in stages[name](spark, docs, "").collect()) == sorted(kept)


def test_documents_keep_a_row_column_of_their_own(spark, prose, tmp_path):
    texts = [prose(40) for _ in range(30)]
    rows = [(i, t, "en", "s", f"own {i}") for i, t in enumerate(texts + texts[:5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "mix_position"]
    assert {r._row for r in result.collect()} == {f"own {i}" for i in range(5, 35)}
