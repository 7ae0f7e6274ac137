"""Latest version per key from change records.

The tables arrive as change records: several versions of a key, exact
repeats, late corrections. The current state keeps one row per key, the
greatest by an ordering that ends in explicit tie-breakers.

The plan is one shuffle on the key columns. ``row_number() = 1`` lets
Spark insert a partial group limit before the exchange, so each map task
forwards only its own best row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (give descending columns).

    Rows that are equal in every ordering column are interchangeable, so
    ``order`` should end in enough columns to make the choice deterministic
    where the data needs it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
