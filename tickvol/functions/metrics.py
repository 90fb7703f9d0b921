"""Accuracy metrics as aggregate expressions, so they run in one distributed pass.

``rmspe`` skips labels of 0, where the relative error is undefined, and ``n_skipped``
counts them. ``r2`` is null when the labels are constant. Rows where either side is null
are ignored by all three, which lets one aggregate score a subset through ``when``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rmspe(y: str | Column = "target", p: str | Column = "prediction") -> Column:
    yc, pc = _c(y), _c(p)
    rel = F.when(yc != 0, (yc - pc) / yc)
    return F.sqrt(F.avg(rel * rel))


def r2(y: str | Column = "target", p: str | Column = "prediction") -> Column:
    yc, pc = _c(y), _c(p)
    both = yc.isNotNull() & pc.isNotNull()
    yb = F.when(both, yc)
    sse = F.sum((yc - pc) * (yc - pc))
    # Sum of squared deviations from the mean, in one pass: n * var_pop.
    sst = F.count(yb) * F.var_pop(yb)
    return F.when(sst > 0, F.lit(1.0) - sse / sst)


def n_skipped(y: str | Column = "target", p: str | Column = "prediction") -> Column:
    return F.count_if((_c(y) == 0) & _c(p).isNotNull()).cast("bigint")


def score_columns(y: str | Column = "target", p: str | Column = "prediction") -> list[Column]:
    """n_skipped, rmspe and r2, in that order."""
    return [
        n_skipped(y, p).alias("n_skipped"),
        rmspe(y, p).alias("rmspe"),
        r2(y, p).alias("r2"),
    ]
