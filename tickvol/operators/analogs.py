"""Forecasts from the past times whose market-wide volatility looked most alike.

The market at a time is one number per stock. Requested times are compared with all past ones,
block by block: a block of requested states goes to every task, and each task keeps only the
nearest labelled times of a stock among its own, so few rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvol.session import checkpointed

BLOCK_CELLS = 1 << 20  # numbers in a block of requested states, and distances taken at once
DECIMALS = 12  # distances that agree to so many are ties


def _by_time(buckets: DataFrame, value: str) -> DataFrame:
    """``(time_id, <value>)`` with the value of every stock as a list of (``stock_id``, ``x``)."""
    pair = F.struct("stock_id", F.col(value).alias("x"))
    return buckets.groupBy("time_id").agg(F.collect_list(pair).alias(value))


def _table(lists: pa.ListArray, stocks: np.ndarray) -> np.ndarray:
    """A row per list and a column per stock, NaN where the stock is not in the list."""
    given = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    names = given.field("stock_id").to_numpy()
    columns = np.searchsorted(stocks, names)
    known = stocks[np.minimum(columns, len(stocks) - 1)] == names
    out = np.full((len(lists), len(stocks)), np.nan)
    out[rows[known], columns[known]] = given.field("x").to_numpy()[known]
    return out


def _states(lists: pa.ListArray, stocks: np.ndarray) -> np.ndarray:
    """Volatility by stock; the mean of the others stands for a stock that has none."""
    table = _table(lists, stocks)
    return np.where(np.isnan(table), np.nanmean(table, axis=1, keepdims=True), table)


def _distances(asked: np.ndarray, past: np.ndarray) -> np.ndarray:
    total = np.zeros((len(asked), len(past)))
    for a, b in zip(asked.T, past.T, strict=True):
        total += (a[:, None] - b) ** 2
    return np.round(np.sqrt(total), DECIMALS)


def _blocks(asked: DataFrame, rows: int) -> Iterator[list]:
    block = []
    for row in asked.toLocalIterator():
        block.append(row)
        if len(block) == rows:
            yield block
            block = []
    if block:
        yield block


def nearest_labels(
    past: DataFrame, labels: DataFrame, now: DataFrame, requests: DataFrame, neighbours: int = 10
) -> DataFrame:
    """``(stock_id, asked, time_id, distance, label)``: for each requested bucket, at time ``asked``, the
    labels of its stock at the ``neighbours`` nearest past times that have one, or more of them
    than that: each task gives its own nearest.

    ``past`` and ``now`` have a volatility ``rv`` per bucket, ``labels`` a ``target``, each bucket once.
    Distances are Euclidean, with a dimension for each stock of ``past`` and ``now``. The driver
    holds the ids of the stocks and one block of requested states at a time.
    """
    spark = past.sparkSession
    known = checkpointed(spark, _by_time(past, "rv").join(_by_time(labels, "target"), "time_id"))
    wanted = requests.groupBy("time_id").agg(F.collect_set("stock_id").alias("wanted"))
    asked = checkpointed(spark, _by_time(now, "rv").join(wanted, "time_id"))
    names = past.select("stock_id").union(now.select("stock_id")).distinct().collect()
    stocks = np.array(sorted(r.stock_id for r in names), np.int32)
    schema = "stock_id int, asked int, time_id int, distance double, label double"
    found = spark.createDataFrame([], schema)
    for block in _blocks(asked, max(1, BLOCK_CELLS // max(1, len(stocks)))):
        pairs = pa.list_(pa.struct([("stock_id", pa.int32()), ("x", pa.float64())]))
        states = _states(pa.array([[p.asDict() for p in r.rv] for r in block], pairs), stocks)
        shared = spark.sparkContext.broadcast((states, [r.time_id for r in block], [sorted(r.wanted) for r in block]))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            states, times, wanted = shared.value
            for batch in batches:
                batch = batch.sort_by("time_id")  # ties go to the earlier time
                ids = batch.column("time_id").to_numpy()
                here = _states(batch.column("rv"), stocks)
                labelled = np.unique(batch.column("target").flatten().field("stock_id").to_numpy())
                labels = _table(batch.column("target"), labelled)
                step = max(1, BLOCK_CELLS // len(ids))
                for start in range(0, len(states), step):
                    for i, far in enumerate(_distances(states[start : start + step], here), start):
                        own = np.flatnonzero(np.isin(labelled, wanted[i]))
                        order = np.argsort(far, kind="stable")
                        present = ~np.isnan(labels[np.ix_(order, own)])
                        place, column = np.nonzero(present & (np.cumsum(present, axis=0) <= neighbours))
                        rows, columns = order[place], own[column]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(labelled[columns], pa.int32()),
                                pa.array(np.full(len(rows), times[i]), pa.int32()),
                                pa.array(ids[rows], pa.int32()),
                                pa.array(far[rows]),
                                pa.array(labels[rows, columns]),
                            ],
                            ["stock_id", "asked", "time_id", "distance", "label"],
                        )

        found = found.union(known.select("time_id", "rv", "target").mapInArrow(search, schema))
    return found


def analog_forecast(
    past: DataFrame, labels: DataFrame, now: DataFrame, requests: DataFrame, neighbours: int = 10
) -> DataFrame:
    """``(row_id, target, n_neighbours)`` per request: the mean label of its stock over the past times
    whose volatilities lie nearest to those of the requested time (see ``nearest_labels``).

    Ties go to the smaller ``time_id``. With fewer labelled times than ``neighbours``, all count;
    with none, or at a time without volatilities, ``target`` is null. Empty tables do no harm.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be at least 1")
    found = nearest_labels(past, labels, now, requests, neighbours)
    nearest = Window.partitionBy("stock_id", "asked").orderBy("distance", "time_id")
    best = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours)
    means = best.groupBy("stock_id", F.col("asked").alias("time_id")).agg(
        F.avg("label").alias("target"), F.count("label").alias("n")
    )
    return requests.join(means, ["stock_id", "time_id"], "left").select(
        "row_id", "target", F.coalesce("n", F.lit(0).cast("long")).alias("n_neighbours")
    )
