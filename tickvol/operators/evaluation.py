"""Scoring forecasts against labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.functions.metrics import score_columns

KEYS = ["stock_id", "time_id"]


def matched(labels: DataFrame, forecast: DataFrame, value: str) -> DataFrame:
    """Labelled buckets that have a forecast: ``(stock_id, time_id, target, prediction)``.

    Both sides hold one row per bucket, so this join is between two tables far smaller
    than the snapshots; adaptive execution broadcasts whichever side turns out small.
    """
    return labels.select(*KEYS, "target").join(
        forecast.select(*KEYS, F.col(value).alias("prediction")), KEYS, "inner"
    )


def score(pairs: DataFrame, by: list[str] | None = None, count_name: str = "n_matched") -> DataFrame:
    """``count, n_skipped, rmspe, r2`` over ``(target, prediction)`` pairs, optionally per group."""
    aggs = [F.count(F.lit(1)).alias(count_name), *score_columns()]
    if by:
        return pairs.groupBy(*by).agg(*aggs)
    return pairs.agg(*aggs)
