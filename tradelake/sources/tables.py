"""Lake tables that other jobs read by name, in the session's catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.sources.state import append_events


@dataclass(frozen=True)
class Extract:
    """An extract on disk and how it enters its table: DELTA rows are added, a FULL extract replaces all rows."""

    table: str
    path: str
    method: str


class ColumnsDiffer(ValueError):
    """An extract does not have the columns of its table."""


def catalog_columns(catalog: DataFrame, schema_name: str, table: str) -> list[str]:
    """The column names of a catalogued table, in order."""
    rows = catalog.where((F.col("schema_name") == schema_name) & (F.col("table_name") == table)).select("position", "field_name").distinct()
    return [r["field_name"] for r in rows.orderBy("position").collect()]


def load_table(spark: SparkSession, database: str, extract: Extract, columns: list[str], ingestion_ts: str) -> int:
    """Load an extract into the lake table of its name, created if absent; the number of rows loaded.

    The extract must have exactly ``columns``, in number, order and case, since
    rows are inserted by position. Every row gets the name of its source file
    and the ingestion time.
    """
    staged = spark.read.parquet(extract.path)
    if staged.columns != columns:
        raise ColumnsDiffer(f"{extract.table} has the columns {staged.columns}, not {columns}")
    rows = staged.select("*", F.col("_metadata.file_name").alias("src_file"), F.lit(ingestion_ts).cast("timestamp_ntz").alias("ingestion_ts"))
    name = f"`{database}`.`{extract.table}`"
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}) USING parquet")
    rows.write.insertInto(name, overwrite=extract.method == "FULL")
    return staged.count()


def load_extracts(spark: SparkSession, database: str, extracts: list[Extract], catalog: DataFrame, ingestion_ts: str,
                  log: str, schema_name: str = "dbo") -> DataFrame:
    """Load a night's extracts; one that is refused is logged and leaves its table as it was, and the others still load.

    Returns ``table_name, method, status`` (LOADED or REFUSED), ``rows_loaded``
    and ``table_rows``, the rows in the table afterwards (0 while there is none).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    results, errors = [], []
    for e in extracts:
        try:
            loaded, status = load_table(spark, database, e, catalog_columns(catalog, schema_name, e.table), ingestion_ts), "LOADED"
        except ColumnsDiffer as error:
            loaded, status = 0, "REFUSED"
            errors.append((ingestion_ts, len(errors) + 1, f"[ERROR]: {error}"))
        name = f"`{database}`.`{e.table}`"
        rows = spark.table(name).count() if spark.catalog.tableExists(name) else 0
        results.append((e.table, e.method, status, loaded, rows))
    if errors:
        append_events(spark.createDataFrame(errors, "run_id string, seq bigint, log_message string"), log,
                      ingestion_ts.replace(":", "-").replace(" ", "T"))
    return spark.createDataFrame(results, "table_name string, method string, status string, rows_loaded bigint, table_rows bigint")
