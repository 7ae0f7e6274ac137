"""Continuous intake of baseline files: each is registered, loaded, given an outcome and archived, once.

A stream lists the files that arrive; its checkpoint remembers their names. The
rows of each batch of files go to a folder of their own, so a batch that is repeated
after a failure replaces its own rows, and the baseline is the latest row of
each key over all files, in whatever order they came.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.plans.current import BASELINE_KEY
from tradelake.sources import fs
from tradelake.sources.delimited import delimited_columns, read_delimited, source_file
from tradelake.sources.files import INTAKE_MARK
from tradelake.streaming.changelog import append_batch, read_log
from tradelake.streaming.jobs import run_to_end

FAILURE, SUCCESS = "FAILURE", "SUCCESS"
FILE_SCHEMA = ("file_name string, product_id bigint, client_id bigint, week_start timestamp_ntz, qty double, "
               "need_processing int, loaded_ts timestamp_ntz")
ROW_SCHEMA = ("product_id bigint, client_id bigint, week_start timestamp_ntz, latest struct<loaded_ts timestamp_ntz, "
              "file_name string, qty double, need_processing int, source_name string>")
LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def _load(spark: SparkSession, files: dict[str, str], target: str) -> dict[str, str]:
    """Write the latest row of each key of each file; what is wrong with files, by name, which then add no row.

    All files, given as paths by name, are read together.
    """
    literal = {name: re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for name, path in files.items()}
    schema = StructType.fromDDL(FILE_SCHEMA)
    headers = delimited_columns(spark, list(literal.values()))
    errors = {name: "other columns" for name in files if headers.get(name) != schema.names}

    def rows() -> DataFrame:
        return read_delimited(spark, [path for name, path in literal.items() if name not in errors], f"{FILE_SCHEMA}, unread string",
                              corrupt_column="unread", extra=[source_file().alias("source_name")])

    if len(errors) < len(files):
        # Only values that are asked for are read, so all are.
        counts = rows().groupBy("source_name").agg(F.count("unread").alias("unread"), *(F.count(c) for c in schema.names))
        errors |= {r["source_name"]: f"{r['unread']} unreadable rows" for r in counts.collect() if r["unread"]}
    if len(errors) < len(files):
        latest = F.max(F.struct("loaded_ts", "file_name", "qty", "need_processing", "source_name"))
        rows().groupBy(*BASELINE_KEY, "source_name").agg(latest.alias("latest")).drop("source_name").write.mode("overwrite").parquet(target)
    return errors


def baseline_intake_stream(spark: SparkSession, intake: str, root: str, archive: str, checkpoint: str,
                           files_per_batch: int = 100) -> None:
    """Take in the files of a folder whose names contain ``.csv`` and that were not taken before, then stop.

    A file that can't be read whole gets the outcome FAILURE and adds no row.
    Files are copied to the archive; the intake folder itself is left as it is,
    for its owner to clear.
    """
    # The names of all files are remembered, however old.
    arrived = (spark.readStream.format("binaryFile").schema(LISTING)
               .options(pathGlobFilter=f"*{INTAKE_MARK}*", maxFileAge="36500d", maxFilesPerTrigger=files_per_batch)
               .load(intake).select("path", F.element_at(F.split("path", "/"), -1).alias("source_name"),
                                    F.col("modificationTime").alias("arrived_at")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, f"{root}/registered")
        files = [(r["path"], r["source_name"]) for r in batch.select("path", "source_name").orderBy("path").collect()]
        errors = _load(batch.sparkSession, {name: path for path, name in files}, f"{root}/rows/batch={batch_id}")
        fs.copy_files(batch.sparkSession, [(path, f"{archive.rstrip('/')}/{name}") for path, name in files])
        outcomes = [(name, FAILURE if name in errors else SUCCESS, errors.get(name)) for _, name in files]
        append_batch(batch.sparkSession.createDataFrame(outcomes, "source_name string, status string, error string"),
                     batch_id, f"{root}/outcomes")

    run_to_end(arrived, on_batch, checkpoint)


def taken_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file taken, with its outcome; null while it is being loaded."""
    registered = read_log(spark, f"{root}/registered", "path string, source_name string, arrived_at timestamp")
    outcomes = read_log(spark, f"{root}/outcomes", "source_name string, status string, error string")
    return registered.drop("batch", "path").join(outcomes.drop("batch"), "source_name", "left")


def taken_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The latest row of each product, client and week over all files taken, and how many of them hold it."""
    if not fs.exists(spark, f"{root}/rows"):
        rows = spark.createDataFrame([], ROW_SCHEMA)
    else:
        rows = spark.read.schema(ROW_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/rows")
    return rows.groupBy(*BASELINE_KEY).agg(F.max("latest").alias("latest"), F.count(F.lit(1)).alias("n_files")).select(
        *BASELINE_KEY, "latest.qty", "latest.need_processing", "latest.loaded_ts", "latest.source_name", "n_files")
