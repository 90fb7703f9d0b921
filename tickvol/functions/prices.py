"""Per-snapshot price expressions.

For book level i, ``N_i = bid_price_i * ask_size_i + ask_price_i * bid_size_i`` and
``V_i = bid_size_i + ask_size_i``: each price is weighted by the opposite side's size.
Every expression is null when an input it needs is null, a divisor is 0 or a logarithm's
argument is not positive, so undefined values never raise and aggregates skip them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_ln(x: str | Column) -> Column:
    """Natural log, null for null or non-positive input."""
    x = _c(x)
    return F.when(x > 0, F.log(x))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that gives null instead of failing on a zero divisor."""
    return F.try_divide(_c(num), _c(den))


def log_ratio(num: str | Column, den: str | Column) -> Column:
    """``ln(num / den)``, null when the ratio is undefined or not positive."""
    return safe_ln(safe_div(num, den))


def level_numerator(level: int) -> Column:
    return F.col(f"bid_price{level}") * F.col(f"ask_size{level}") + F.col(
        f"ask_price{level}"
    ) * F.col(f"bid_size{level}")


def level_volume(level: int) -> Column:
    return F.col(f"bid_size{level}") + F.col(f"ask_size{level}")


def wap_pooled() -> Column:
    """Weighted average price pooling both levels: ``(N1 + N2) / (V1 + V2)``."""
    return safe_div(level_numerator(1) + level_numerator(2), level_volume(1) + level_volume(2))


def wap_level_mean() -> Column:
    """Mean of the two per-level weighted average prices: ``(N1/V1 + N2/V2) / 2``."""
    return (
        safe_div(level_numerator(1), level_volume(1)) + safe_div(level_numerator(2), level_volume(2))
    ) / F.lit(2.0)


def bid_ask_spread() -> Column:
    """Relative spread: lowest present ask over highest present bid, minus 1."""
    return (
        safe_div(
            F.least("ask_price1", "ask_price2"), F.greatest("bid_price1", "bid_price2")
        )
        - F.lit(1.0)
    )


def log_price_ratio() -> Column:
    """``ln(ask_price1 / bid_price1)``."""
    return log_ratio("ask_price1", "bid_price1")


def log_size_ratio() -> Column:
    """``ln(ask_size1 / bid_size1)``."""
    return log_ratio("ask_size1", "bid_size1")


def row_id(stock_id: str | Column = "stock_id", time_id: str | Column = "time_id") -> Column:
    """Bucket identifier ``"<stock_id>-<time_id>"`` in plain decimal."""
    return F.concat(
        _c(stock_id).cast("string"), F.lit("-"), _c(time_id).cast("string")
    )
