"""Exact money aggregates.

Money is stored as ``decimal(10,2)``. Sums are taken as decimals, so they do not
depend on partition order, and only the final value becomes a double. Means are
``double(exact sum) / count of non-null values``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)


def money(col: Column | str) -> Column:
    """The value as an exact two-decimal amount (exact for values read from doubles too)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact sum of non-null amounts, as a decimal."""
    return F.sum(money(col))


def money_mean(col: Column | str) -> Column:
    """Mean of non-null amounts from the exact sum; null when there is none."""
    return F.try_divide(money_sum(col).cast("double"), F.count(money(col)).cast("double"))
