"""Consecutive numbering of rows in a global order without a single task.

A window without a partition would pull every row into one task. Instead
the rows are range-partitioned on the ordering (balanced by sampling),
each partition numbers its own rows, and a small table of partition sizes
gives every partition its starting number. The numbered rows are
checkpointed once, so the sizes and the rows come from the same sampled
range bounds, also when a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.session import cut_lineage


def with_sequence(df: DataFrame, order: Sequence[Column], name: str = "seq", start: int = 1,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: start, start+1, ... following ``order`` over the whole table."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = cut_lineage(ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    ))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a window over it stays small.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") + F.lit(start - 1)).cast("long")
    ).drop("_part", "_local", "_before")
