"""Database-to-lake extraction: full and change-stamp extracts, landing,
reconciliation, quality checks and the nightly raw upload run.

An extract is the source table normalised by its catalog types and given
``#QCCount``, the source row count under the same predicate. The count is
taken at the source, not from the landed rows, so reconciliation can fail.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tradelake.functions.offsets import stamp_to_utc
from tradelake.operators.latest import latest_per_key
from tradelake.plans.catalog import (
    CHANGE_STAMP,
    QC_COLUMN,
    ColumnRule,
    catalog_snapshot,
    entity_rules,
    extract_manifest,
    filter_tables,
    landed_schema,
    normalize_columns,
)
from tradelake.sources.delimited import SEPARATOR, read_delimited
from tradelake.sources.lake import land_raw, read_dataset, write_dataset
from tradelake.sources.state import append_events, latest_state

# Offsets stay within a day of UTC, so a stamp's wall-clock text lies within
# a day of its UTC value. Text comparisons on that widened window reach the
# Parquet scan as pushed filters; the exact UTC test follows.
_STAMP_MARGIN = dt.timedelta(days=1)

#: When a row was last modified, in tables without a change stamp.
MODIFIED = "LastModifiedDate"


def _text_bound(value: str, shift: dt.timedelta) -> str:
    t = dt.datetime.fromisoformat(value) + shift
    return t.strftime("%Y-%m-%d %H:%M:%S")


def stamp_window(df: DataFrame, lo: str, hi: str, column: str = CHANGE_STAMP, stamp_is_text: bool = True) -> DataFrame:
    """Rows whose change stamp in UTC lies in ``[lo, hi]``, both ends included.

    Null stamps never qualify. For offset text the filter first narrows on
    the text itself, which Parquet can use to skip row groups.
    """
    c = F.col(column)
    lo_ts, hi_ts = F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")
    if not stamp_is_text:
        return df.where(c.between(lo_ts, hi_ts))
    rough = (c >= F.lit(_text_bound(lo, -_STAMP_MARGIN))) & (
        c < F.lit(_text_bound(hi, _STAMP_MARGIN + dt.timedelta(seconds=1))))
    utc = stamp_to_utc(c)
    return df.where(rough).where(utc.between(lo_ts, hi_ts))


def with_qc_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Add ``#QCCount``, the row count of ``df`` itself, to every row."""
    n = df.count()
    return df.withColumn(QC_COLUMN, F.lit(n).cast("long")), n


def extract(df: DataFrame, rules: list[ColumnRule], method: str, lo: str | None = None,
            hi: str | None = None) -> DataFrame:
    """The normalised rows of a full or delta extract (without the count).

    A delta goes by the change stamp, or by the modification time in a table without one.
    """
    if method == "DELTA":
        column = CHANGE_STAMP if CHANGE_STAMP in df.columns else MODIFIED
        df = stamp_window(df, lo, hi, column, isinstance(df.schema[column].dataType, StringType))
    return normalize_columns(df, rules)


# ---------------------------------------------------------------- results


@dataclass
class EntityResult:
    schema_name: str
    table_name: str
    method: str
    qc_count: int | None
    rows_landed: int
    status: str
    target_path: str | None
    start: dt.datetime
    duration_ms: int
    error: str | None = None
    fmt: str | None = None


ENTITY_RESULT_SCHEMA = ("schema_name string, table_name string, method string, qc_count bigint, "
                        "rows_landed bigint, status string")


def land_entity(spark: SparkSession, find: Callable[[], DataFrame | None], rules: list[ColumnRule], schema_name: str, table_name: str,
                method: str, raw_root: str, load_date: str, lo: str | None, hi: str | None,
                fmt: str = "CSV") -> EntityResult:
    """Extract, count, land and read back one entity; what goes wrong with it is its result, not an exception."""
    result = EntityResult(schema_name, table_name, method, None, 0, "FAILURE", None,
                          dt.datetime.now(dt.UTC).replace(tzinfo=None), 0, "no source data", fmt)
    t0 = time.monotonic()
    try:
        if (df := find()) is None:
            return result
        counted, result.qc_count = with_qc_count(extract(df, rules, method, lo, hi))
        result.target_path = land_raw(counted, raw_root, load_date, schema_name, table_name, method, fmt)
        result.rows_landed = read_dataset(spark, result.target_path, fmt, counted.schema).count()
        complete = result.rows_landed == result.qc_count
        result.status, result.error = ("COMPLETE", None) if complete else ("FAILURE", "landed rows differ from the source count")
    except Exception as exc:  # the other entities go on
        result.error = str(exc)
    result.duration_ms = int((time.monotonic() - t0) * 1000)
    return result


def results_frame(spark: SparkSession, results: list[EntityResult]) -> DataFrame:
    rows = [(r.schema_name, r.table_name, r.method, r.qc_count, r.rows_landed, r.status) for r in results]
    return spark.createDataFrame(rows, ENTITY_RESULT_SCHEMA)


# ---------------------------------------------------------------- raw upload


def planned_bytes(df: DataFrame) -> int:
    """How large Spark takes the rows to be, from the sizes of the files they come from."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@dataclass(frozen=True)
class RunSettings:
    run_id: str
    job: str
    source: str
    lo: str
    hi: str
    load_date: str
    raw_root: str
    audit_root: str
    allow: str = ""
    deny: str = ""
    fmt: str = "PARQUET"
    parallel: int = 4


def raw_upload_run(spark: SparkSession, tables: Callable[[str], DataFrame | None], catalog: DataFrame,
                   settings: RunSettings) -> DataFrame:
    """The nightly extraction of the catalogued tables into the raw zone.

    Tables are selected from the catalog by the allow and deny lists; a
    table with a STAMP column is extracted by change stamp in ``[lo, hi]``,
    any other in full. Each is normalised, counted at the source, landed and
    read back. The run stores its catalog snapshot and manifest, opens and
    closes one entity audit row per table, appends a run audit row,
    advances the bookmark to ``hi`` only when every entity completed, and
    drops run audit rows older than the retention limit.
    """
    from tradelake.plans.audit_store import AuditStore

    store = AuditStore(spark, settings.audit_root)
    started = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    selected = filter_tables(catalog_snapshot(catalog, settings.load_date), settings.allow, settings.deny)
    manifest = extract_manifest(selected)
    store.save_run_files(settings.run_id, {"catalog": selected, "manifest": manifest})
    entries = manifest.select("schema_name", "table_name", "method").orderBy("schema_name", "table_name").collect()
    store.open_entities(settings.run_id, [(e["schema_name"], e["table_name"]) for e in entries],
                        settings.raw_root, settings.fmt)

    def size(e) -> int:
        try:
            df = tables(e["table_name"])
        except Exception:  # extracting it will tell what is wrong
            return 0
        return 0 if df is None else planned_bytes(df)

    def one(e) -> EntityResult:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", e["table_name"])
        rules = entity_rules(selected, e["schema_name"], e["table_name"])
        return land_entity(spark, lambda: tables(e["table_name"]), rules, e["schema_name"], e["table_name"],
                           e["method"], settings.raw_root, settings.load_date, settings.lo, settings.hi,
                           settings.fmt)

    # Entities are independent Spark jobs, submitted from a few threads. The
    # largest start first, since they take longest; as each has a pool of its own,
    # a fair scheduler lets the small ones finish beside them.
    with ThreadPoolExecutor(max_workers=max(1, min(settings.parallel, len(entries)))) as pool:
        sizes = dict(zip(entries, pool.map(size, entries)))
        results = list(pool.map(one, sorted(entries, key=sizes.get, reverse=True)))
    store.close_entities(settings.run_id, results)
    ok = all(r.status == "COMPLETE" for r in results)
    ended = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    store.append_run(settings.run_id, settings.source, started, ended, "COMPLETE" if ok else "FAILURE")
    if ok:
        store.advance_bookmark(settings.job, settings.source, settings.hi, settings.run_id)
    return results_frame(spark, results)


NIGHT_SCHEMA = ("run_id string, table_name string, method string, lo string, hi string, rows_landed bigint, "
                "status string, run_status string, bookmark string")


def continue_upload(spark: SparkSession, tables: Callable[[str], DataFrame | None], catalog: DataFrame,
                    settings: RunSettings) -> DataFrame:
    """A raw upload from the bookmark stored under the audit root to ``settings.hi``.

    ``settings.lo`` counts only before the first complete run. A failed run
    leaves the bookmark, so the next one makes up for it. Returns a row for
    each table with the window, the outcome and the bookmark stored afterwards.
    """
    from tradelake.plans.audit_store import AuditStore

    store = AuditStore(spark, settings.audit_root)
    lo = store.bookmark(settings.job, settings.source) or settings.lo
    results = raw_upload_run(spark, tables, catalog, replace(settings, lo=lo)).collect()
    status = "COMPLETE" if all(r["status"] == "COMPLETE" for r in results) else "FAILURE"
    after = store.bookmark(settings.job, settings.source) or settings.lo
    rows = [(settings.run_id, r["table_name"], r["method"], lo, settings.hi, r["rows_landed"], r["status"], status, after)
            for r in results]
    times = {c: F.col(c).cast("timestamp_ntz") for c in ("lo", "hi", "bookmark")}
    return spark.createDataFrame(rows, NIGHT_SCHEMA).withColumns(times)


# ---------------------------------------------------------------- refresh


def refresh_copy(spark: SparkSession, source_at: Callable[[str], DataFrame], times: Iterable[str], key: str, name: str,
                 root: str) -> DataFrame:
    """A lake copy of a table without a change stamp, brought up to date at each of the rising ``times``.

    ``source_at(t)`` is the source as it stands at ``t``. The first time takes
    all rows, each later one those modified since the time before, both ends
    included. Each extract is landed and checked against the source's count
    before its rows are added to the copy, where the latest row of each key
    counts.
    """
    before, schema = None, None
    for t in times:
        source = source_at(t)
        method = "DELTA" if before else "FULL"
        landed = land_entity(spark, lambda source=source: source, [], "dbo", name, method, f"{root}/raw",
                             t.replace(":", "-").replace(" ", "T"), before, t, "PARQUET")
        if landed.status != "COMPLETE":
            raise ValueError(f"extract of {name} at {t} failed: {landed.error}")
        rows = latest_per_key(spark.read.parquet(landed.target_path).drop(QC_COLUMN), [key], [F.col(MODIFIED).desc_nulls_last()])
        rows = rows.withColumnRenamed(MODIFIED, "last_modified").withColumn("last_extracted", F.lit(t).cast("timestamp_ntz"))
        append_events(rows, f"{root}/copy/{name}", t.replace(":", "-").replace(" ", "T"))
        before, schema = t, rows.schema
    return latest_state(spark, f"{root}/copy/{name}", schema, [key], [F.col("last_extracted").desc()])


# ---------------------------------------------------------------- reconcile


def delta_land_reconcile(spark: SparkSession, source: DataFrame, catalog: DataFrame, schema_name: str,
                         table_name: str, lo: str, hi: str, load_date: str, raw_root: str,
                         text_columns: tuple[str, ...] = ("name", "brand")) -> DataFrame:
    """Delta-extract one table, land it, read it back and reconcile the count."""
    rules = entity_rules(catalog, schema_name, table_name)
    r = land_entity(spark, lambda: source, rules, schema_name, table_name, "DELTA", raw_root, load_date, lo, hi)
    back = read_dataset(spark, r.target_path, "CSV", landed_schema(rules, source.schema).add(QC_COLUMN, LongType()))
    dirty = F.lit(False)
    for c in text_columns:
        if c in back.columns:
            dirty = dirty | F.coalesce(F.col(c).rlike("[\r\n]"), F.lit(False))
    n_dirty = back.where(dirty).count()
    clean = n_dirty == 0
    row = (table_name, r.qc_count, r.rows_landed, clean, r.rows_landed == r.qc_count and clean)
    return spark.createDataFrame([row], "table_name string, qc_count bigint, landed_rows bigint, "
                                        "text_clean boolean, passed boolean")


# ---------------------------------------------------------------- input copy


def nightly_input_copy(spark: SparkSession, tables: Callable[[str], DataFrame], catalog: DataFrame,
                       entities: list[str], run_id: str, copy_root: str, audit_root: str,
                       schema_name: str = "dbo") -> DataFrame:
    """Full copies of the night's input tables, one current copy per entity.

    Each copy replaces the previous one; tables the catalog describes are
    normalised by it. Entity and run audit rows record the outcome.
    """
    from tradelake.plans.audit_store import AuditStore

    store = AuditStore(spark, audit_root)
    started = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    store.open_entities(run_id, [(schema_name, e) for e in entities], copy_root, "PARQUET")
    results = []
    for name in entities:
        t0 = time.monotonic()
        result = EntityResult(schema_name, name, "FULL", None, 0, "FAILURE", f"{copy_root.rstrip('/')}/{name}",
                              dt.datetime.now(dt.UTC).replace(tzinfo=None), 0, None, "PARQUET")
        try:
            source = tables(name)
            result.qc_count, rules = source.count(), entity_rules(catalog, schema_name, name)
            write_dataset(normalize_columns(source, rules) if rules else source, result.target_path, "PARQUET")
            result.rows_landed = spark.read.parquet(result.target_path).count()
            result.status = "COMPLETE" if result.rows_landed == result.qc_count else "FAILURE"
        except Exception as exc:  # the other tables are still copied
            result.error = str(exc)
        result.duration_ms = int((time.monotonic() - t0) * 1000)
        results.append(result)
    rows = [(r.table_name, r.rows_landed, r.qc_count, r.status) for r in results]
    store.close_entities(run_id, results)
    ok = all(r.status == "COMPLETE" for r in results)
    store.append_run(run_id, "nightly-input", started, dt.datetime.now(dt.UTC).replace(tzinfo=None),
                     "COMPLETE" if ok else "FAILURE")
    return spark.createDataFrame(rows, "table_name string, rows_copied bigint, source_rows bigint, status string")


# ---------------------------------------------------------------- quality


QUALITY_SCHEMA = ("table_name string, landed_rows bigint, qc_count bigint, missing_columns array<string>, "
                  "extra_columns array<string>, null_violations bigint, bad_rows bigint, passed boolean")


def landed_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header of a landed delimited extract."""
    return spark.read.option("sep", SEPARATOR).option("header", "true").csv(path).columns


def quality_check(spark: SparkSession, path: str, rules: list[ColumnRule], table_name: str,
                  source: StructType | None = None, counted: int = 0) -> tuple:
    """Check one landed extract against its catalog: counts, columns, nulls, unreadable rows.

    ``counted`` is the source's row count, which an extract without rows can't carry itself.
    """
    header = landed_columns(spark, path)
    known = {r.name for r in rules}
    missing = sorted(known - set(header))
    extra = sorted(set(header) - known - {QC_COLUMN})
    types = {f.name: f.dataType for f in landed_schema(rules, source).fields}
    fields = [StructField(c, LongType() if c == QC_COLUMN else types.get(c, StringType()), True) for c in header]
    schema = StructType(fields + [StructField("_corrupt", StringType(), True)])
    df = read_delimited(spark, path, schema, corrupt_column="_corrupt")
    required = [r.name for r in rules if not r.nullable and r.name in header]
    good = F.col("_corrupt").isNull()
    null_hit = F.lit(False)
    for c in required:
        null_hit = null_hit | F.col(f"`{c}`").isNull()
    qc = F.max(F.col(f"`{QC_COLUMN}`")) if QC_COLUMN in header else F.lit(None).cast("long")
    r = df.agg(F.count(F.lit(1)).alias("n"), qc.alias("qc"),
               F.count_if(good & null_hit).alias("nulls"), F.count_if(~good).alias("bad")).first()
    landed, qc_value = int(r["n"]), r["qc"]
    passed = (landed == (counted if qc_value is None else qc_value) and not missing and not extra and r["nulls"] == 0 and r["bad"] == 0)
    return (table_name, landed, qc_value, missing, extra, int(r["nulls"]), int(r["bad"]), passed)


def raw_quality_check(spark: SparkSession, landed: dict[str, str], catalog: DataFrame, schema_name: str = "dbo",
                      sources: dict[str, StructType] | None = None, counts: dict[str, int] | None = None) -> DataFrame:
    """One quality row per landed entity; ``passed`` only when everything agrees."""
    rows = [quality_check(spark, path, entity_rules(catalog, schema_name, name), name, (sources or {}).get(name),
                          (counts or {}).get(name, 0))
            for name, path in sorted(landed.items())]
    return spark.createDataFrame(rows, QUALITY_SCHEMA)


def require_passed(quality: DataFrame) -> None:
    """Raise when an entity of a quality check failed, naming all that did."""
    failed = sorted(r["table_name"] for r in quality.where(~F.col("passed")).select("table_name").collect())
    if failed:
        raise ValueError(f"quality check failed for {', '.join(failed)}")


# ---------------------------------------------------------------- profile


def raw_column_profile(df: DataFrame, rsd: float = 0.0125) -> DataFrame:
    """Per column: rows, exact nulls and approximate distinct non-null values.

    Each row is unpivoted into one (column, value hash) pair per column and
    the pairs are grouped by column: one pass, a handful of groups, and one
    HyperLogLog++ sketch per group merged across tasks (many sketches in a
    single aggregate would make its row buffer, and the generated code,
    huge). The 64-bit hash keeps each value's own type; nulls stay null.
    The default ``rsd`` gives 2^13 registers, a standard error of about
    1.2%, so a 5% error is more than four standard errors away; small
    counts are exact.
    """
    names = df.columns
    pairs = F.array(*[
        F.struct(F.lit(i).alias("i"),
                 F.when(F.col(f"`{c}`").isNull(), F.lit(None).cast("long"))
                 .otherwise(F.xxhash64(F.col(f"`{c}`"))).alias("h"))
        for i, c in enumerate(names)])
    long = df.select(F.inline(pairs))
    prof = long.groupBy("i").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("h").isNull()).alias("nulls"),
        F.approx_count_distinct("h", rsd).alias("approx_distinct"))
    label = F.element_at(F.array(*[F.lit(c) for c in names]), F.col("i") + 1)
    return prof.select(label.alias("column_name"), F.col("rows").cast("long"), F.col("nulls").cast("long"),
                       F.col("approx_distinct").cast("double"))


# ---------------------------------------------------------------- test SQL

def _stamp_utc_sql(col: str) -> str:
    from tradelake.plans.current import stamp_sql

    return stamp_sql(col)


# Source counts of the tables with data: (table, full count, count in the stamp window).
_SOURCE_COUNTS_SQL = f"""
SELECT 'promos' AS t, (SELECT count(*) FROM promos) AS full_n,
       (SELECT count(*) FROM promos WHERE {_stamp_utc_sql('STAMP')} BETWEEN TIMESTAMP '{{lo}}' AND TIMESTAMP '{{hi}}') AS delta_n
UNION ALL SELECT 'deliveries', (SELECT count(*) FROM deliveries),
       (SELECT count(*) FROM deliveries WHERE {_stamp_utc_sql('STAMP')} BETWEEN TIMESTAMP '{{lo}}' AND TIMESTAMP '{{hi}}')
UNION ALL SELECT 'materials', (SELECT count(*) FROM materials), NULL
UNION ALL SELECT 'incidents', (SELECT count(*) FROM incidents), NULL
UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines), NULL
UNION ALL SELECT 'promo_products', (SELECT count(*) FROM promo_products), NULL
UNION ALL SELECT 'supports', (SELECT count(*) FROM supports), NULL
"""

RAW_UPLOAD_RUN_SQL = f"""
WITH e AS (SELECT schema_name, table_name,
                  CASE WHEN bool_or(field_name = 'STAMP') THEN 'DELTA' ELSE 'FULL' END AS method
           FROM catalog_columns
           WHERE schema_name IS DISTINCT FROM 'sys' AND (schema_name || '.' || table_name) LIKE '{{allow}}'
           GROUP BY schema_name, table_name),
c AS ({_SOURCE_COUNTS_SQL})
SELECT e.schema_name, e.table_name, e.method,
       CASE WHEN c.t IS NULL THEN NULL WHEN e.method = 'DELTA' THEN c.delta_n ELSE c.full_n END AS qc_count,
       coalesce(CASE WHEN e.method = 'DELTA' THEN c.delta_n ELSE c.full_n END, 0) AS rows_landed,
       CASE WHEN c.t IS NULL THEN 'FAILURE' ELSE 'COMPLETE' END AS status
FROM e LEFT JOIN c ON c.t = e.table_name
"""

DELTA_LAND_RECONCILE_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM promos
           WHERE {_stamp_utc_sql('STAMP')} BETWEEN TIMESTAMP '{{lo}}' AND TIMESTAMP '{{hi}}')
SELECT 'promos' AS table_name, n AS qc_count, n AS landed_rows, true AS text_clean, true AS passed FROM n
"""

NIGHTLY_INPUT_COPY_SQL = """
SELECT 'promos' AS table_name, count(*) AS rows_copied, count(*) AS source_rows, 'COMPLETE' AS status FROM promos
UNION ALL SELECT 'promo_products', count(*), count(*), 'COMPLETE' FROM promo_products
UNION ALL SELECT 'supports', count(*), count(*), 'COMPLETE' FROM supports
UNION ALL SELECT 'incidents', count(*), count(*), 'COMPLETE' FROM incidents
"""

RAW_QUALITY_CHECK_SQL = f"""
WITH q AS (
  SELECT 'deliveries' AS table_name, count(*) AS n, count(*) FILTER (WHERE delivery_id IS NULL OR line_no IS NULL
         OR shipto_id IS NULL OR product_id IS NULL OR ship_ts IS NULL OR qty IS NULL
         OR {_stamp_utc_sql('STAMP')} IS NULL) AS nulls FROM deliveries
  UNION ALL SELECT 'promos', count(*), count(*) FILTER (WHERE promo_id IS NULL OR budget_year IS NULL
         OR start_ts IS NULL OR {_stamp_utc_sql('STAMP')} IS NULL) FROM promos
  UNION ALL SELECT 'order_lines', count(*), count(*) FILTER (WHERE order_id IS NULL OR line_no IS NULL
         OR shipto_id IS NULL OR product_id IS NULL OR order_ts IS NULL OR qty IS NULL) FROM order_lines)
SELECT table_name, n AS landed_rows, CASE WHEN n > 0 THEN n END AS qc_count, CAST([] AS VARCHAR[]) AS missing_columns,
       CAST([] AS VARCHAR[]) AS extra_columns, nulls AS null_violations, 0 AS bad_rows, nulls = 0 AS passed
FROM q
"""
