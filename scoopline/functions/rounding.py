"""Half-to-even rounding of doubles at a fixed number of decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round ``col`` half to even at ``digits`` decimals, as ``rint(x * 10^d) / 10^d``.

    Scaling first and rounding the scaled double matches NumPy and DuckDB's
    ``round_even`` on doubles; ``bround`` works on the exact binary value and
    disagrees with them on values such as 2.675.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)
