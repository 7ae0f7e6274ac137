"""Validity intervals from dated records, and as-of lookups into them.

A record is valid from its date until the next record of the same group.
Turning records into ``[valid_from, valid_to)`` intervals makes an as-of
lookup an equi-join on the group plus a range condition that matches at
most one interval per group, so nothing fans out. The equi-join keys let
AQE split a skewed key on the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.latest import latest_per_key


def validity_intervals(df: DataFrame, group: Sequence[str], from_col: str, tie_order: Sequence[Column],
                       to_col: str = "valid_to") -> DataFrame:
    """One interval per distinct ``from_col`` of each group.

    Records sharing a start keep the first by ``tie_order``; ``to_col`` is
    the next greater start of the group, null for the last. A null group
    value forms its own group.
    """
    one_per_start = latest_per_key(df, [*group, from_col], list(tie_order))
    w = Window.partitionBy(*group).orderBy(F.col(from_col))
    return one_per_start.withColumn(to_col, F.lead(from_col).over(w))


def in_interval(ts: Column, start: Column, end: Column) -> Column:
    """``start <= ts < end``, an open end (null) reaching forever."""
    return (start <= ts) & (end.isNull() | (ts < end))
