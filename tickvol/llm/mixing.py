"""Mixing sources to target weights by Pfair scheduling.

Documents of a source form short runs, and the mix has a slot for each run. If every source gave at
exactly its weight until it ran out, its i-th run would be given over a known stretch of slots:
these are the run's release time and deadline. In each slot goes, of all released runs, the one
with the earliest deadline. Every run then lies between its release and its deadline, so no
source is ever a whole run off its weight.

A long mix is cut into spans that tasks fill side by side. How many runs of each source a span
takes follows from the same rule, applied to whole spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 5000  # documents of a source that are numbered in one group
SPAN_SLOTS = 1 << 20  # slots that one task fills
PLAN_CELLS = 10_000_000  # numbers in the plan, one per span and source, at most
_EXACT = 1e-6  # of a slot, for rounding errors


@dataclass
class Flow:
    """What sources would have given at any time if each gave exactly at its weight until it ran
    out, with ``counts`` runs and ``weights`` by source."""

    counts: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        ends = self.counts / self.weights
        order = np.argsort(ends, kind="stable")
        left = np.append(self.weights[order][::-1].cumsum()[::-1], 0)
        gone = np.append(0, self.counts[order].cumsum())
        # Rounds in which a source of weight 1 gives a run, and the slots that they take.
        self.rounds = np.append(0, ends[order])
        self.slots = np.append(0, gone[:-1] + ends[order] * left[:-1])

    def window(self, source: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First slot of each run, and the slot before which it has to come."""
        start, end = (np.interp(i / self.weights[source], self.rounds, self.slots) for i in (run, run + 1))
        return np.floor(start + _EXACT).astype(np.int64), np.ceil(end - _EXACT).astype(np.int64)

    def given(self, slot: int) -> np.ndarray:
        """Runs of each source before a slot, in fractions."""
        return np.minimum(self.weights * np.interp(slot, self.slots, self.rounds), self.counts)


def plan_spans(flow: Flow, span: int) -> np.ndarray:
    """Runs of each source (column) before each span (row) and at the end."""
    total, sources = int(flow.counts.sum()), np.arange(len(flow.counts))
    plan = [np.zeros(len(sources), np.int64)]
    for slot in range(span, total, span):
        given = flow.given(slot)
        taken = np.maximum(plan[-1], np.floor(given + _EXACT).astype(np.int64))  # due before the slot
        open_ = np.flatnonzero((given - _EXACT > taken) & (taken < flow.counts))
        first = np.argsort(flow.window(open_, taken[open_])[1], kind="stable")
        taken[open_[first[: slot - int(taken.sum())]]] += 1
        plan.append(taken)
    return np.array([*plan, flow.counts])


def fill_span(flow: Flow, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Source and number of each run in a span, in order, and its slot.

    Where no run is released, which only the cut between spans can bring about, the next one to be
    released comes early.
    """
    size = after - before
    source = np.repeat(np.arange(len(size)), size)
    run = np.arange(len(source)) - np.repeat(size.cumsum() - size, size) + before[source]
    release, deadline = flow.window(source, run)
    order = np.argsort(release, kind="stable")
    released, due = release[order].tolist(), deadline[order].tolist()
    ready: list[tuple[int, int]] = []
    out, at, start = np.zeros(len(order), np.int64), 0, int(before.sum())
    for slot in range(start, start + len(order)):
        while at < len(order) and (released[at] <= slot or not ready):
            heappush(ready, (due[at], at))
            at += 1
        out[slot - start] = heappop(ready)[1]
    chosen = order[out]
    return source[chosen], run[chosen], np.arange(start, start + len(order))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    block_rows: int = 16,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """All rows of ``docs`` plus ``mix_position``: reading in its order gives every source its
    target share, to within one block of ``block_rows`` documents, for as long as it lasts.

    ``weights`` default to the square root of each source's size, which lifts small sources
    and holds back large ones; sources without a positive weight get the smallest one given. Null
    sources count as one source. No row is dropped or repeated, and repeated rows each get a
    place. Within a source the order is that of a hash of the id; positions are distinct, with
    gaps after a source's last, partial run. An existing ``mix_position`` is replaced. An empty
    table gives an empty result.

    A run has half a block, since the cut between spans may cost a run. The driver and the tasks
    that fill spans hold ``PLAN_CELLS`` numbers at most, but one per source at least.
    """
    spark = docs.sparkSession
    name = F.coalesce(F.col(source_column).cast("string"), F.lit(""))
    kept = [c for c in docs.columns if c != "mix_position"]
    sizes = {r[0]: r[1] for r in docs.groupBy(name.alias("s")).count().orderBy("s").collect()}
    if not sizes:
        return docs.select(*kept, F.lit(None).cast("long").alias("mix_position"))
    wanted = {k: float(n) ** 0.5 for k, n in sizes.items()} if weights is None else weights
    least = min((w for w in wanted.values() if w > 0), default=1.0)
    wanted = [w if (w := wanted.get(k, least)) > 0 else least for k in sizes]
    size = max(1, block_rows // 2)
    flow = Flow(np.array([-(-n // size) for n in sizes.values()], np.int64), np.array(wanted, float))
    span = max(SPAN_SLOTS, -(-int(flow.counts.sum()) * len(sizes) // PLAN_CELLS))
    plan = plan_spans(flow, span)
    shared = spark.sparkContext.broadcast((flow, plan, np.array(list(sizes), object)))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flow, plan, names = shared.value
        for batch in batches:
            for i in batch["id"]:
                source, run, slot = fill_span(flow, plan[i], plan[i + 1])
                yield pd.DataFrame({"source": names[source], "run": run, "slot": slot})

    spans = spark.range(0, len(plan) - 1, 1, len(plan) - 1)
    slots = spans.mapInPandas(fill, "source string, run long, slot long")

    parts = spark.createDataFrame([(k, -(-n // PART_ROWS)) for k, n in sizes.items()], "source string, parts long")
    keyed = (
        docs.select(
            F.struct(*kept).alias("row"),
            name.alias("source"),
            F.col(id_column).alias("id"),
            F.xxhash64(F.col(id_column).cast("string")).alias("order"),
        )
        .join(F.broadcast(parts), "source")  # one row per source, as the driver holds
        .withColumn("part", F.pmod("order", "parts"))
    )
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("source", "part").count().select(
        "source", "part", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    # The slots of a part's runs, in order; a run may reach into the next part.
    runs = F.sequence(F.floor(F.col("offset") / size), F.floor((F.col("offset") + F.col("count") - 1) / size))
    places = (
        offsets.select("source", "part", "offset", F.explode(runs).alias("run"))
        .join(slots, ["source", "run"])
        .groupBy("source", "part", "offset")
        .agg(F.array_sort(F.collect_list("slot")).alias("slots"))
    )
    within = F.row_number().over(Window.partitionBy("source", "part").orderBy("order", "id"))
    ranked = keyed.withColumn("within", within - 1).join(places, ["source", "part"])
    rank = F.col("offset") + F.col("within")
    slot = F.get("slots", (F.floor(rank / size) - F.floor(F.col("offset") / size)).cast("int"))
    return ranked.select("row.*", (slot * size + rank % size).alias("mix_position"))
