"""Wide numerics rendered as text, as the extraction does for precision 38."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wide_decimal_text(col: Column | str) -> Column:
    """Exact plain text of a decimal: sign, integer digits, point, all scale digits.

    Spark renders decimals without exponent or grouping, keeping every
    digit of the scale, so ``0.00000001`` as ``decimal(38,10)`` gives
    ``0.0000000100``. There is no length cap: a negative ``decimal(38,38)``
    needs 41 characters.
    """
    return (F.col(col) if isinstance(col, str) else col).cast("string")
