"""What jobs leave for later runs, as plain folders of Spark's own writer.

Results: every run writes its tables into a folder of its own, and readers name
the run. State: every run appends events to a table, in a folder named for the
run, and readers sum them up; nothing that was written is changed. A run that
is repeated replaces its own folder only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.operators.latest import latest_per_key
from tradelake.sources import fs


def write_results(folder: str, tables: dict[str, DataFrame]) -> None:
    """Write all tables of one run into its folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")


def append_events(events: DataFrame, path: str, run: str) -> None:
    """Add a run's events to a state table; a repeated run replaces its earlier ones."""
    events.write.mode("overwrite").parquet(f"{path.rstrip('/')}/run={run}")


def read_events(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The events of all runs, with these columns; none before the first run."""
    empty = spark.createDataFrame([], schema)
    if not fs.exists(spark, path):
        return empty
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns)


def latest_groups(spark: SparkSession, path: str, schema: str | StructType, key: str) -> DataFrame:
    """For each key, all rows that the last run with that key wrote; runs follow each other by name."""
    rows = read_events(spark, path, spark.createDataFrame([], schema).schema.add("run", "string"))
    last = rows.groupBy(key).agg(F.max("run").alias("run"))
    return rows.join(last, [key, "run"], "left_semi").drop("run")


def latest_state(spark: SparkSession, path: str, schema: str | StructType, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The state that the events leave: for each key the first by ``order``."""
    return latest_per_key(read_events(spark, path, schema), list(keys), list(order))


