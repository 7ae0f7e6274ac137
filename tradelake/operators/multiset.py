"""Order-independent comparison of two tables.

Two tables are equal as multisets when every distinct row appears the same
number of times in both. The check first compares row counts and two
order-independent content checksums (sums of 64-bit row hashes with two
seeds, summed as decimals so they never overflow); tables that differ
there are unequal. Otherwise each side is grouped by a 128-bit digest of its
rows and the counts are joined, so that only digests are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Checksum:
    rows: int
    hash_a: int
    hash_b: int


def _row_hashes(df: DataFrame) -> list:
    cols = [F.col(f"`{c}`") for c in sorted(df.columns)]
    row = F.struct(*cols)
    return [
        F.coalesce(F.sum(F.xxhash64(row).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")),
        F.coalesce(F.sum(F.hash(row, F.lit(7)).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")),
    ]


def checksum(df: DataFrame) -> Checksum:
    """Row count and two content checksums, independent of row and column order."""
    a, b = _row_hashes(df)
    r = df.agg(F.count(F.lit(1)).alias("n"), a.alias("a"), b.alias("b")).first()
    return Checksum(int(r["n"]), int(r["a"]), int(r["b"]))


def _row_counts(df: DataFrame, name: str) -> DataFrame:
    """How often each row occurs, by a digest that tells which columns are null."""
    cols = [F.col(f"`{c}`") for c in sorted(df.columns)]
    cells = [*cols, *(c.isNull() for c in cols)]
    digests = df.select(F.xxhash64(*cells).alias("a"), F.xxhash64(F.lit("second"), *cells).alias("b"))
    return digests.groupBy("a", "b").agg(F.count(F.lit(1)).alias(name))


def same_multiset(left: DataFrame, right: DataFrame) -> bool:
    """Multiset equality of two tables with the same column names."""
    if sorted(left.columns) != sorted(right.columns) or checksum(left) != checksum(right):
        return False
    counts = _row_counts(left, "n_left").join(_row_counts(right, "n_right"), ["a", "b"], "full_outer")
    return counts.where(~F.col("n_left").eqNullSafe(F.col("n_right"))).isEmpty()
