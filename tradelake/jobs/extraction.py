"""Scheduled extraction, audit and lake jobs over a data folder.

Each function takes ``(spark, data_root)``: it reads the folder's tables,
runs one job with the defaults of ``tradelake.jobs.params``, writes under
a fresh folder in the session's shared folder, and returns the job's
result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.decimals import wide_decimal_text
from tradelake.functions.offsets import repair_offset_timestamp, stamp_to_utc
from tradelake.functions.text import strip_newlines
from tradelake.jobs import params as P
from tradelake.plans import audit, catalog, extract, ledger
from tradelake.plans.audit_store import AuditStore, audited_build
from tradelake.plans.marts import orders_delivery, price_list
from tradelake.session import new_work_dir, read_table
from tradelake.sources import fs
from tradelake.sources.delimited import read_delimited, write_delimited
from tradelake.sources.lake import ingest_with_lineage, land_raw, read_raw_zone, write_dataset
from tradelake.sources.state import append_events, latest_groups
from tradelake.sources.messages import decode_value, publish_messages, read_messages, to_messages


def _tables(spark: SparkSession, root: str):
    """Finds a table's data under ``root``; None for a catalogued table without any."""
    def get(name: str) -> DataFrame | None:
        return read_table(spark, root, name) if fs.exists(spark, f"{root.rstrip('/')}/{name}.parquet") else None
    return get


# ------------------------------------------------------------ catalog


def run_catalog_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Catalog snapshot for the run date, stored with the run's audit files."""
    snap = catalog.catalog_snapshot(read_table(spark, root, "catalog_columns"), P.RUN_DATE)
    store = new_work_dir(spark, "catalog-snapshot")
    AuditStore(spark, store).save_run_files(P.RUN_DATE, {"catalog": snap})
    return spark.read.parquet(f"{store}/runs/run_id={P.RUN_DATE}/catalog")


def run_filter_tables(spark: SparkSession, root: str) -> DataFrame:
    return catalog.filter_tables(read_table(spark, root, "catalog_columns"), P.ALLOW, P.DENY)


def run_extract_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The extraction manifest, stored (without extraction text) with the run."""
    manifest = catalog.extract_manifest(read_table(spark, root, "catalog_columns"), P.DELTA_TABLES)
    store = new_work_dir(spark, "manifest")
    AuditStore(spark, store).save_run_files(P.RUN_DATE, {"manifest": manifest})
    return spark.read.parquet(f"{store}/runs/run_id={P.RUN_DATE}/manifest")


def run_normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    rules = catalog.entity_rules(read_table(spark, root, "catalog_columns"), "dbo", "materials")
    return catalog.normalize_columns(read_table(spark, root, "materials"), rules)


# The catalog types dbo.materials' brand and name as nvarchar; every other column passes unchanged.
NORMALIZE_COLUMNS_SQL = """
SELECT product_id, ean, replace(replace(brand, chr(13), ''), chr(10), '') AS brand, size, category,
       replace(replace(name, chr(13), ''), chr(10), '') AS name, disabled, created_ts
FROM materials
"""


def run_strip_newlines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ship_to_nodes").select("node_id", strip_newlines("name").alias("name"))


STRIP_NEWLINES_SQL = "SELECT node_id, replace(replace(name, chr(13), ''), chr(10), '') AS name FROM ship_to_nodes"


def run_wide_decimal_text(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deliveries").select(
        "delivery_id", "line_no", "STAMP", wide_decimal_text("value").alias("value_text"))


# DuckDB renders a decimal(38,10) with its full scale and no exponent.
WIDE_DECIMAL_TEXT_SQL = "SELECT delivery_id, line_no, STAMP, CAST(value AS VARCHAR) AS value_text FROM deliveries"


def run_repair_offset_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return (read_table(spark, root, "promos").select("created_at").distinct()
            .select("created_at", repair_offset_timestamp("created_at").alias("repaired")))


def _offset_parts_sql(col: str) -> str:
    """DuckDB struct of an offset text's parts: wall clock text, sign and offset minutes (for test SQL)."""
    pattern = r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?\s*([+-])(\d{2}):?(\d{2})\s*$"
    m = f"regexp_extract({col}, '{pattern}', ['d', 't', 'f', 'sign', 'oh', 'om'])"
    return f"""(SELECT {{
        'wall': CASE WHEN x.d <> '' THEN x.d || ' ' || x.t || '.' || rpad(substr(x.f || '.', 2, 6), 6, '0') END,
        'minutes': CASE WHEN x.d <> '' THEN (CASE WHEN x.sign = '-' THEN -1 ELSE 1 END)
                                            * (CAST(x.oh AS INTEGER) * 60 + CAST(x.om AS INTEGER)) END}}
        FROM (SELECT UNNEST({m})) x)"""


REPAIR_OFFSET_TIMESTAMP_SQL = f"""
WITH t AS (SELECT DISTINCT created_at FROM promos),
p AS (SELECT created_at, {_offset_parts_sql('created_at')} AS o FROM t),
w AS (SELECT created_at, o.minutes AS minutes, TRY_CAST(o.wall AS TIMESTAMP) AS wall,
             CASE WHEN substr(o.wall, 6, 5) = '02-29' THEN '1900-02-28' || substr(o.wall, 11)
                  ELSE '1900' || substr(o.wall, 5) END AS wall_1900 FROM p)
SELECT created_at,
       CASE WHEN year(wall) < 1900 THEN CAST(wall_1900 AS TIMESTAMP) - CASE WHEN minutes < 0 THEN INTERVAL 3 HOUR
                                                                             ELSE INTERVAL 0 HOUR END
            WHEN minutes < 0 THEN wall - INTERVAL 3 HOUR
            ELSE wall - minutes * INTERVAL 1 MINUTE END AS repaired
FROM w
"""


def run_stamp_to_utc(spark: SparkSession, root: str) -> DataFrame:
    return (read_table(spark, root, "deliveries").select("STAMP").distinct()
            .select("STAMP", stamp_to_utc("STAMP").alias("stamp_utc")))


STAMP_TO_UTC_SQL = f"""
WITH p AS (SELECT STAMP, {_offset_parts_sql('STAMP')} AS o FROM (SELECT DISTINCT STAMP FROM deliveries))
SELECT STAMP, TRY_CAST(o.wall AS TIMESTAMP) - o.minutes * INTERVAL 1 MINUTE AS stamp_utc FROM p
"""


# ------------------------------------------------------------ extraction


def run_raw_upload(spark: SparkSession, root: str) -> DataFrame:
    """The nightly raw upload of the dbo tables for the bookmark window."""
    work = new_work_dir(spark, "raw-upload")
    settings = extract.RunSettings(
        run_id=P.RAW_RUN_ID, job=P.BOOKMARK_JOB, source=P.BOOKMARK_SOURCE, lo=P.RAW_LO, hi=P.RAW_HI,
        load_date=P.RAW_LOAD_DATE, raw_root=f"{work}/raw", audit_root=f"{work}/audit",
        allow=P.RAW_ALLOW, deny=P.RAW_DENY)
    return extract.raw_upload_run(spark, _tables(spark, root), read_table(spark, root, "catalog_columns"), settings)


def run_delta_land_reconcile(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "delta-reconcile")
    return extract.delta_land_reconcile(
        spark, read_table(spark, root, "promos"), read_table(spark, root, "catalog_columns"), "dbo", "promos",
        P.RECONCILE_LO, P.RECONCILE_HI, P.RECONCILE_DATE, f"{work}/raw")


def run_nightly_input_copy(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "input-copy")
    return extract.nightly_input_copy(spark, lambda n: read_table(spark, root, n),
                                      read_table(spark, root, "catalog_columns"), P.COPY_ENTITIES, P.COPY_RUN_ID,
                                      f"{work}/current", f"{work}/audit")


def run_raw_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Full extracts of deliveries, promos and order lines, landed, then checked."""
    work = new_work_dir(spark, "raw-qc")
    cat = read_table(spark, root, "catalog_columns")
    landed, sources, counts = {}, {}, {}
    for name in ("deliveries", "promos", "order_lines"):
        src = read_table(spark, root, name)
        rules = catalog.entity_rules(cat, "dbo", name)
        r = extract.land_entity(spark, lambda src=src: src, rules, "dbo", name, "FULL", f"{work}/raw", P.RAW_LOAD_DATE, None, None)
        landed[name], sources[name], counts[name] = r.target_path, src.schema, r.qc_count
    result = extract.raw_quality_check(spark, landed, cat, "dbo", sources, counts)
    result.write.mode("overwrite").parquet(f"{work}/audit/quality")
    saved = spark.read.parquet(f"{work}/audit/quality")
    extract.require_passed(saved)
    return saved


def run_raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return extract.raw_column_profile(read_table(spark, root, "deliveries"))


# Delivery delta windows landed in order; the third lands the first load date again.
LAND_WINDOWS = [("2024-01-01 00:00:00", "2024-01-15 00:00:00", "2024-01-15"),
                ("2024-01-15 00:00:00", "2024-02-01 00:00:00", "2024-02-01"),
                ("2024-01-05 00:00:00", "2024-01-10 00:00:00", "2024-01-15")]


def run_land_raw(spark: SparkSession, root: str) -> DataFrame:
    """Three landings of delivery deltas; the third repeats the first load date."""
    work = new_work_dir(spark, "land-raw")
    deliveries = read_table(spark, root, "deliveries")
    rules = catalog.entity_rules(read_table(spark, root, "catalog_columns"), "dbo", "deliveries")
    keep = [r for r in rules if r.name == "STAMP"]
    for lo, hi, day in LAND_WINDOWS:
        rows = extract.extract(deliveries, keep, "DELTA", lo, hi)
        land_raw(rows, f"{work}/raw", day, "dbo", "deliveries", "DELTA")
    schema = deliveries.withColumn("STAMP", stamp_to_utc("STAMP")).schema
    return read_raw_zone(spark, f"{work}/raw", schema)


def run_export_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Materials written as lossless delimited parts and read back."""
    work = new_work_dir(spark, "export")
    materials = read_table(spark, root, "materials")
    write_delimited(materials, f"{work}/materials")
    return read_delimited(spark, f"{work}/materials", materials.schema)


def run_hive_ingestion(spark: SparkSession, root: str) -> DataFrame:
    """The staged deliveries appended to a new lake table with their lineage."""
    target = f"{new_work_dir(spark, 'ingest')}/deliveries_lake"
    staged = spark.read.parquet(f"{root.rstrip('/')}/deliveries.parquet")
    ingest_with_lineage(staged, target, P.INGESTION_TS)
    return spark.read.parquet(target)


# ------------------------------------------------------------ audits


def _bus(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bus_messages")


def run_flatten_results(spark: SparkSession, root: str) -> DataFrame:
    return audit.flatten_results(_bus(spark, root))


def _entity_audit(spark: SparkSession, root: str) -> DataFrame:
    bus = _bus(spark, root)
    manifest = audit.manifest_entities(read_table(spark, root, "catalog_columns"))
    return audit.audit_entities(audit.flatten_results(bus), audit.run_ids(bus), manifest)


def run_audit_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entity audit rows, keyed by run id: those of a later audit take the place of a run's earlier ones."""
    store = f"{new_work_dir(spark, 'entity-audit')}/entity_audit"
    append_events(_entity_audit(spark, root), store, P.RUN_DATE)
    return latest_groups(spark, store, audit.ENTITY_AUDIT_SCHEMA, "run_id")


def _run_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_runs(_entity_audit(spark, root), _bus(spark, root))


def run_audit_runs(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'run-audit')}/run_audit"
    _run_audit(spark, root).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def run_advance_bookmark(spark: SparkSession, root: str) -> DataFrame:
    """The bookmark of (job, source) after the runs seen on the bus."""
    work = new_work_dir(spark, "bookmark")
    state = spark.createDataFrame([], audit.BOOKMARK_SCHEMA)
    new_state = audit.advance_bookmark(state, _run_audit(spark, root), P.BOOKMARK_JOB, P.BOOKMARK_SOURCE,
                                       P.BOOKMARK_INITIAL)
    new_state.write.mode("overwrite").parquet(f"{work}/bookmarks")
    back = spark.read.parquet(f"{work}/bookmarks")
    return back.where((F.col("job") == P.BOOKMARK_JOB) & (F.col("source") == P.BOOKMARK_SOURCE))


def run_append_error_log(spark: SparkSession, root: str) -> DataFrame:
    """Failed file outcomes appended to a log table created by the first append."""
    log = f"{new_work_dir(spark, 'error-log')}/log"
    audit.error_log_rows(_bus(spark, root), P.LOG_RUN_ID).write.mode("append").parquet(log)
    return spark.read.parquet(log).where(F.col("run_id") == P.LOG_RUN_ID)


def run_apply_retention(spark: SparkSession, root: str) -> DataFrame:
    """Messages landed by day, then the expired day folders of this landing deleted."""
    work = new_work_dir(spark, "retention")
    bus = _bus(spark, root)
    path = f"{work}/messages"
    bus.withColumn("msg_date", F.to_date("msg_ts")).write.mode("overwrite").partitionBy("msg_date").parquet(path)
    expire_day_folders(spark, path, "msg_date", P.RETENTION_AS_OF, P.RETENTION_DAYS)
    kept = spark.read.parquet(path).drop("msg_date")
    return audit.retained(kept, "msg_ts", P.RETENTION_AS_OF, P.RETENTION_DAYS).select(*bus.columns)


def expire_day_folders(spark: SparkSession, path: str, column: str, as_of: str, keep_days: int) -> list[str]:
    """Delete the ``column=<date>`` folders of a table this run wrote that are older than the limit."""
    import datetime as dt

    limit = dt.date.fromisoformat(as_of)
    removed = []
    for e in fs.list_dir(spark, path):
        if e.is_dir and e.name.startswith(f"{column}="):
            day = dt.date.fromisoformat(e.name.split("=", 1)[1])
            if (limit - day).days > keep_days:
                fs.delete_own(spark, e.path)
                removed.append(e.name)
    return removed


def run_audit_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Output audit of one mart run building orders_delivery (Parquet) and price_list (CSV)."""
    work = new_work_dir(spark, "output-audit")
    audit_path = f"{work}/audit/outputs"
    run_id = "marts-" + P.RUN_DATE
    od_path = f"{work}/marts/orders_delivery/{P.RUN_DATE}"
    od = orders_delivery(read_table(spark, root, "order_lines"), read_table(spark, root, "deliveries"))
    audited_build(spark, run_id, "orders_delivery", od, lambda d: d.write.mode("overwrite").parquet(od_path),
                  lambda: spark.read.parquet(od_path), od_path, "PARQUET", audit_path)
    pl_path = f"{work}/marts/price_list"
    pl = price_list(read_table(spark, root, "conditions"))
    audited_build(spark, run_id, "price_list", pl, lambda d: write_dataset(d, pl_path, "CSV"),
                  lambda: read_delimited(spark, pl_path, pl.schema), pl_path, "CSV", audit_path)
    return spark.read.parquet(audit_path)


# ------------------------------------------------------------ ledger


def run_file_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger.file_ledger(ledger.file_events(_bus(spark, root)))


# ------------------------------------------------------------ messages


INCIDENT_SCHEMA = ("incident_id bigint, client_id bigint, promo_id bigint, kind string, created_ts timestamp_ntz, "
                   "processed_ts timestamp_ntz")


def run_publish_json(spark: SparkSession, root: str) -> DataFrame:
    """Incidents published as JSON messages to a file sink, read back and decoded."""
    sink = f"{new_work_dir(spark, 'publish')}/incidents-topic"
    incidents = read_table(spark, root, "incidents")
    publish_messages(to_messages(incidents, "incident_id", "incidents"), sink)
    back = read_messages(spark, sink)
    return decode_value(back, spark.createDataFrame([], INCIDENT_SCHEMA).schema)


def land_raw_sql() -> str:
    """DuckDB statement of ``run_land_raw``'s result (for tests)."""
    from tradelake.plans.current import stamp_sql

    utc = stamp_sql("STAMP")
    parts = []
    for lo, hi, day in LAND_WINDOWS[1:]:
        parts.append(f"SELECT * REPLACE ({utc} AS STAMP), DATE '{day}' AS load_date, 'dbo' AS schema_name, "
                     f"'deliveries' AS entity, 'DELTA' AS method FROM deliveries "
                     f"WHERE {utc} BETWEEN TIMESTAMP '{lo}' AND TIMESTAMP '{hi}'")
    return " UNION ALL ".join(parts)
