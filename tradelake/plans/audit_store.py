"""Where extraction runs keep their audit trail.

Under one audit root:

- ``runs/run_id=<id>/<name>``: files stored with a run (catalog snapshot,
  manifest), replaced when the run is repeated;
- ``entity_audit/run_id=<id>``: one row per entity of the run, written as
  PROCESS when the run opens and replaced by the final rows when it closes;
- ``run_audit``: one row per run;
- ``bookmarks``: every bookmark that a complete run set; the greatest of each
  (job, source) counts.

The last two are state tables (``tradelake.sources.state``): a run only adds to
them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.plans.audit import BOOKMARK_SCHEMA
from tradelake.sources.state import append_events, latest_state, read_events

ENTITY_AUDIT_TABLE_SCHEMA = (
    "PipelineRunId string, Schema string, EntityName string, TargetPath string, TargetFormat string, "
    "StartDate timestamp_ntz, Duration bigint, Status string, ErrorDescription string")

RUN_AUDIT_SCHEMA = ("PipelineRunId string, SystemName string, StartDate timestamp_ntz, EndDate timestamp_ntz, "
                    "Status string")


class AuditStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def save_run_files(self, run_id: str, frames: dict[str, DataFrame]) -> None:
        for name, df in frames.items():
            df.write.mode("overwrite").parquet(f"{self.root}/runs/run_id={run_id}/{name}")

    def _entity_path(self, run_id: str) -> str:
        return f"{self.root}/entity_audit/run_id={run_id}"

    def open_entities(self, run_id: str, entities: list[tuple[str, str]], target_root: str, fmt: str) -> None:
        now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        rows = [(run_id, s, t, f"{target_root}/{s}/{t}", fmt, now, 0, "PROCESS", None) for s, t in entities]
        self.spark.createDataFrame(rows, ENTITY_AUDIT_TABLE_SCHEMA).write.mode("overwrite").parquet(
            self._entity_path(run_id))

    def close_entities(self, run_id: str, results) -> None:
        rows = [(run_id, r.schema_name, r.table_name, r.target_path, r.fmt, r.start,
                 int(r.duration_ms), r.status, r.error) for r in results]
        self.spark.createDataFrame(rows, ENTITY_AUDIT_TABLE_SCHEMA).write.mode("overwrite").parquet(
            self._entity_path(run_id))

    def entity_audit(self, run_id: str) -> DataFrame:
        return self.spark.read.parquet(self._entity_path(run_id))

    def append_run(self, run_id: str, system: str, start: dt.datetime, end: dt.datetime, status: str) -> None:
        append_events(self.spark.createDataFrame([(run_id, system, start, end, status)], RUN_AUDIT_SCHEMA),
                      f"{self.root}/run_audit", run_id)

    def run_audit(self, keep_days: int = 14) -> DataFrame:
        """One row for each run that started at most ``keep_days`` days before the latest run ended."""
        runs = read_events(self.spark, f"{self.root}/run_audit", RUN_AUDIT_SCHEMA)
        last = runs.agg(F.to_date(F.max("EndDate"))).first()[0]
        return runs.where(F.date_diff(F.lit(last), F.to_date("StartDate")) <= keep_days)

    def bookmarks(self) -> DataFrame:
        return latest_state(self.spark, f"{self.root}/bookmarks", BOOKMARK_SCHEMA, ["job", "source"],
                            [F.col("bookmark").desc_nulls_last(), F.col("last_run_id")])

    def bookmark(self, job: str, source: str) -> str | None:
        """The stored bookmark of (job, source), or None before its first complete run."""
        mine = self.bookmarks().where((F.col("job") == job) & (F.col("source") == source))
        found = mine.select(F.col("bookmark").cast("string").alias("b")).first()
        return found and found["b"]

    def advance_bookmark(self, job: str, source: str, to: str, run_id: str) -> None:
        """Move (job, source) to ``to`` unless it is already later; others untouched."""
        row = self.spark.createDataFrame([(job, source, dt.datetime.fromisoformat(to), run_id)],
                                         "job string, source string, bookmark timestamp_ntz, last_run_id string")
        append_events(row, f"{self.root}/bookmarks", f"{job}.{source}.{run_id}")


OUTPUT_AUDIT_SCHEMA = ("run_id string, entity_name string, target_path string, target_format string, status string, "
                       "rows_written bigint, start_ts timestamp_ntz, duration_s bigint")


def audited_build(spark: SparkSession, run_id: str, entity: str, df: DataFrame, write, read_back,
                  target_path: str, target_format: str, audit_path: str) -> tuple:
    """Build one dataset and append its output audit row.

    ``write(df)`` writes the dataset and ``read_back()`` returns what was
    written. The rows written are counted while writing (an observed metric,
    no second pass); the build is COMPLETE when the dataset reads back with
    that many rows. Returns the audit row.
    """
    import time

    from pyspark.sql import Observation

    start = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    t0 = time.monotonic()
    obs = Observation(f"rows_{entity}_{abs(hash((run_id, target_path))) % 10**8}")
    try:
        write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
        written = int(obs.get["rows"])
        status = "COMPLETE" if read_back().count() == written else "FAILURE"
    except Exception:  # a failed build is audited as FAILURE, then raised
        row = (run_id, entity, target_path, target_format, "FAILURE", None, start, int(time.monotonic() - t0))
        spark.createDataFrame([row], OUTPUT_AUDIT_SCHEMA).write.mode("append").parquet(audit_path)
        raise
    row = (run_id, entity, target_path, target_format, status, written if status == "COMPLETE" else None, start,
           int(time.monotonic() - t0))
    spark.createDataFrame([row], OUTPUT_AUDIT_SCHEMA).write.mode("append").parquet(audit_path)
    return row
