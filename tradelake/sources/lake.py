"""Lake zones: landing, reloads, replication, archives, compaction and lineage.

Each function moves table data with Spark readers and writers. Reruns are
idempotent: a write replaces exactly its own target (a load date, a
dataset, an archive date), never a shared parent, and an empty result
still replaces what was there.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tradelake.operators.multiset import same_multiset
from tradelake.session import new_work_dir
from tradelake.sources import fs
from tradelake.sources.delimited import read_delimited, write_delimited

FORMATS = ("PARQUET", "CSV")


def write_dataset(df: DataFrame, path: str, fmt: str = "PARQUET", mode: str = "overwrite",
                  files: int | None = None) -> None:
    """Write a dataset as Parquet or as lossless delimited text."""
    if fmt.upper() == "CSV":
        write_delimited(df, path, mode=mode, files=files)
    else:
        out = df if files is None else df.repartition(files)
        out.write.mode(mode).parquet(path)


def read_dataset(spark: SparkSession, path: str, fmt: str = "PARQUET",
                 schema: StructType | str | None = None) -> DataFrame:
    """Read a dataset written by ``write_dataset``."""
    if fmt.upper() == "CSV":
        if schema is None:
            raise ValueError("delimited datasets are read with an explicit schema")
        return read_delimited(spark, path, schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


# ----------------------------------------------------------------- landing


LAYOUTS = ("dated", "current", "flat")


def landing_path(root: str, load_date: str, schema_name: str, entity: str, method: str,
                 layout: str = "dated") -> str:
    """The folder of one landed extract.

    ``dated``: ``root/load_date/schema/entity/method``, one folder per load;
    ``current``: ``root/entity``, the current copy of each entity;
    ``flat``: ``root/schema.entity``.
    """
    root = root.rstrip("/")
    if layout == "dated":
        return f"{root}/{load_date}/{schema_name}/{entity}/{method}"
    if layout == "current":
        return f"{root}/{entity}"
    if layout == "flat":
        return f"{root}/{schema_name}.{entity}"
    raise ValueError(f"unknown layout {layout!r}; use one of {LAYOUTS}")


def land_raw(df: DataFrame, root: str, load_date: str, schema_name: str, entity: str, method: str,
             fmt: str = "CSV", layout: str = "dated") -> str:
    """Land one extract under its own folder; a rerun replaces that folder only.

    Overwriting the extract's own path (not a dynamic partition overwrite)
    also replaces the old rows when the new extract is empty.
    """
    path = landing_path(root, load_date, schema_name, entity, method, layout)
    write_dataset(df, path, fmt)
    return path


def read_raw_zone(spark: SparkSession, root: str, schema: StructType, fmt: str = "CSV",
                  entity: str = "*", schema_name: str = "*", method: str = "*") -> DataFrame:
    """Everything landed for the matching entities, with the layout as columns.

    load_date, schema_name, entity and method come from each file's path.
    """
    root = root.rstrip("/")
    pattern = f"{root}/*/{schema_name}/{entity}/{method}"
    df = read_dataset(spark, pattern, fmt, schema)
    layout = r"/([^/]+)/([^/]+)/([^/]+)/([^/]+)/[^/]+$"
    path = F.col("_metadata.file_path")
    return df.select(
        "*",
        F.to_date(F.regexp_extract(path, layout, 1)).alias("load_date"),
        F.regexp_extract(path, layout, 2).alias("schema_name"),
        F.regexp_extract(path, layout, 3).alias("entity"),
        F.regexp_extract(path, layout, 4).alias("method"),
    )


# ----------------------------------------------------------------- reloads


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    rows_loaded: int | None
    matches: bool
    error: str | None = None


def reload_tables(spark: SparkSession, manifest: Iterable[tuple[str, str]], schema: dict[str, StructType] | None = None,
                  src_format: str = "CSV", target_format: str = "PARQUET") -> list[LoadResult]:
    """Empty each target and load its source folder's parts into it.

    ``manifest`` holds (source folder, target path) pairs. Each entry is its
    own job, so a failed entry leaves the others as loaded. For a JDBC
    target the same step is ``write.option("truncate", True).jdbc(...,
    mode="overwrite")``.
    """
    results = []
    for src, target in manifest:
        name = target.rstrip("/").rsplit("/", 1)[-1]
        try:
            source = read_dataset(spark, src, src_format, (schema or {}).get(name))
            write_dataset(source, target, target_format)
            loaded = read_dataset(spark, target, target_format, source.schema)
            results.append(LoadResult(name, loaded.count(), same_multiset(source, loaded)))
        except Exception as exc:  # one failed load must not stop the others
            results.append(LoadResult(name, None, False, str(exc)))
    return results


# ------------------------------------------------------------- replication


@dataclass(frozen=True)
class CopyResult:
    src_path: str
    dst_path: str
    rows_copied: int | None
    status: str


def copy_target(src_path: str, local_root: str, tail: int) -> str:
    """``local_root`` + the last ``tail`` segments of the source path."""
    segments = [s for s in re.split(r"/+", src_path.split("://", 1)[-1]) if s]
    return f"{local_root.rstrip('/')}/" + "/".join(segments[-tail:])


def replicate_datasets(spark: SparkSession, manifest: Iterable[tuple[str, str, int]], local_root: str,
                       schemas: dict[str, StructType] | None = None) -> list[CopyResult]:
    """Replace the local copy of each (source path, format, tail) dataset.

    The copy keeps the source format and replaces only its own target.
    Its status is COMPLETE when it reads back equal to the source as a
    multiset.
    """
    results = []
    for src, fmt, tail in manifest:
        dst = copy_target(src, local_root, tail)
        try:
            source = read_dataset(spark, src, fmt, (schemas or {}).get(src))
            write_dataset(source, dst, fmt)
            copy = read_dataset(spark, dst, fmt, source.schema)
            ok = same_multiset(source, copy)
            results.append(CopyResult(src, dst, copy.count(), "COMPLETE" if ok else "FAILURE"))
        except Exception:  # a failed dataset is reported, the others go on
            results.append(CopyResult(src, dst, None, "FAILURE"))
    return results


# ----------------------------------------------------------------- archive


def archive_snapshot(tables: dict[str, DataFrame], root: str, archive_date: str) -> None:
    """Keep a dated copy of each table under ``root/table/archive_date=d``.

    Each date folder is written directly, so a rerun replaces that date
    only, also with an empty table.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}/archive_date={archive_date}")


def archive_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (table_name, archive_date) present under the archive root."""
    tables = [e.name for e in fs.list_dir(spark, root) if e.is_dir]
    parts = []
    for name in tables:
        for entry in fs.list_dir(spark, f"{root.rstrip('/')}/{name}"):
            if entry.is_dir and entry.name.startswith("archive_date="):
                df = spark.read.parquet(entry.path)
                parts.append(df.agg(F.count(F.lit(1)).alias("rows_archived")).select(
                    F.lit(name).alias("table_name"),
                    F.lit(entry.name.split("=", 1)[1]).cast("date").alias("archive_date"), "rows_archived"))
    if not parts:
        return spark.createDataFrame([], "table_name string, archive_date date, rows_archived bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------------- compaction


def consolidate_parts(spark: SparkSession, src_glob: str, dst: str, files: int, schema: StructType) -> DataFrame:
    """Compact many small delimited parts into ``files`` files; rows unchanged.

    Each file is written by one task. So that it has few bytes to read, the rows
    are first sorted and compressed by all tasks. Returns the consolidated rows
    read back: in pieces, unless a text has line breaks or only white space.
    """
    source = read_delimited(spark, src_glob, schema)
    texts = [F.col(f"`{f.name}`").rlike(r"[\r\n]|^[\x00-\x20]+$") for f in source.schema.fields if f.dataType == StringType()]
    whole = Observation("texts_to_read_whole")
    found = F.count_if(reduce(Column.__or__, (F.coalesce(t, F.lit(False)) for t in texts), F.lit(False)))
    staged = new_work_dir(spark, "compact")
    (source.observe(whole, found.alias("rows")).sortWithinPartitions(*(f"`{c}`" for c in source.columns))
     .write.option("compression", "zstd").parquet(staged))
    rows = spark.read.parquet(staged)
    # Few rows are read in fewer pieces than there are files, so they are dealt out.
    write_delimited(rows.coalesce(files) if rows.rdd.getNumPartitions() >= files else rows.repartition(files), dst)
    return read_delimited(spark, dst, schema, multiline=whole.get["rows"] > 0)


# ----------------------------------------------------------------- lineage


def ingest_with_lineage(staged: DataFrame, target_path: str, ingestion_ts: str) -> None:
    """Append staged rows to a lake table with their file name and ingestion time.

    ``staged`` must be read straight from its files, so each row knows the
    file it came from. The table is created by the first append; later runs
    only add rows.
    """
    rows = staged.select("*", F.col("_metadata.file_name").alias("src_file"),
                         F.lit(ingestion_ts).cast("timestamp_ntz").alias("ingestion_ts"))
    rows.write.mode("append").parquet(target_path)


def append_select(spark: SparkSession, table_path: str, predicate: str) -> None:
    """Append to a table the rows of that same table matching ``predicate``.

    The appended rows are those of the table before the statement: the
    source files are listed when the query is planned, and the new files
    are written alongside them, never over them.
    """
    t = spark.read.parquet(table_path)
    t.where(F.expr(predicate)).write.mode("append").parquet(table_path)
