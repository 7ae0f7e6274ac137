"""Extraction reconciliation and stream restarts on rows built here."""

import datetime as dt
import os

import pytest

from tradelake.plans import extract
from tradelake.plans.audit import ENTITY_AUDIT_SCHEMA
from tradelake.plans.audit_store import AuditStore, audited_build
from tradelake.plans.catalog import ColumnRule
from tradelake.sources.delimited import write_delimited

T = dt.datetime
RULES = [ColumnRule("id", "bigint", 19, 0, False), ColumnRule("name", "nvarchar", 50, None, True),
         ColumnRule("STAMP", "datetimeoffset", 7, None, False)]


def _source(spark):
    rows = [(1, "a\nb", "2024-01-02 00:00:00.0000000 +00:00"), (2, None, "2024-01-03 00:00:00.0000000 +01:00"),
            (2, None, "2024-01-03 00:00:00.0000000 +01:00")]
    return spark.createDataFrame(rows, "id long, name string, STAMP string")


def test_quality_check_passes_then_fails_on_damage(spark, workdir):
    src = _source(spark)
    r = extract.land_entity(spark, lambda: src, RULES, "dbo", "t", "FULL", f"{workdir}/raw", "2024-01-05", None, None)
    assert (r.qc_count, r.rows_landed, r.status) == (3, 3, "COMPLETE")
    ok = extract.quality_check(spark, r.target_path, RULES, "t")
    assert ok[-1] is True and ok[1:3] == (3, 3)
    empty = extract.land_entity(spark, lambda: src, RULES, "dbo", "e", "DELTA", f"{workdir}/raw", "2024-01-05",
                                "2030-01-01 00:00:00", "2030-01-02 00:00:00")
    assert extract.quality_check(spark, empty.target_path, RULES, "e")[-1] is True
    assert extract.quality_check(spark, empty.target_path, RULES, "e", counted=3)[-1] is False
    landed = spark.read.option("sep", "\x01").option("header", "true").option("multiLine", "true").csv(r.target_path)
    write_delimited(landed.limit(2), f"{workdir}/less")
    assert extract.quality_check(spark, f"{workdir}/less", RULES, "t")[-1] is False
    write_delimited(landed.drop("name"), f"{workdir}/narrow")
    narrow = extract.quality_check(spark, f"{workdir}/narrow", RULES, "t")
    assert narrow[3] == ["name"] and narrow[-1] is False


def test_delta_counts_at_source(spark, workdir):
    src = _source(spark)
    r = extract.land_entity(spark, lambda: src, RULES, "dbo", "t", "DELTA", f"{workdir}/raw", "2024-01-05",
                            "2024-01-02 00:00:00", "2024-01-02 23:00:00")
    assert (r.qc_count, r.rows_landed) == (3, 3)
    r = extract.land_entity(spark, lambda: src, RULES, "dbo", "t", "DELTA", f"{workdir}/raw", "2024-01-05",
                            "2024-01-02 00:00:00", "2024-01-02 22:59:59")
    assert (r.qc_count, r.rows_landed) == (1, 1)


def test_a_table_that_fails_does_not_stop_the_run(spark, workdir):
    names = [f"t{i}" for i in range(8)]
    columns = [("dbo", t, c, i, kind, size, null, dt.date(2024, 1, 1), scale) for t in names for i, (c, kind, size, null, scale) in
               enumerate([("id", "bigint", 19, 0, 0), ("name", "nvarchar", 50, 1, None)], 1)]
    catalog = spark.createDataFrame(columns, "schema_name string, table_name string, field_name string, position int, "
                                             "field_type string, size int, is_null int, update_date date, scale int")

    def tables(name):
        if name == "t3":
            raise ValueError("unreadable " + "x" * 5000)
        return spark.createDataFrame([(1, "a"), (2, None)], "id long, name string") if name != "t5" else None

    settings = extract.RunSettings("r1", "job", "source", "2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-02",
                                   f"{workdir}/raw", f"{workdir}/audit", fmt="PARQUET")
    got = {r["table_name"]: (r["rows_landed"], r["status"]) for r in extract.raw_upload_run(spark, tables, catalog, settings).collect()}
    assert got == {t: (0, "FAILURE") if t in ("t3", "t5") else (2, "COMPLETE") for t in names}
    store = AuditStore(spark, f"{workdir}/audit")
    audit = {r["EntityName"]: r for r in store.entity_audit("r1").collect()}
    assert audit["t3"]["ErrorDescription"] == "unreadable " + "x" * 5000 and audit["t1"]["TargetFormat"] == "PARQUET"
    assert [r["Status"] for r in store.run_audit().collect()] == ["FAILURE"] and store.bookmarks().count() == 0


def test_the_largest_table_is_extracted_first_in_a_pool_of_its_own(spark, workdir):
    names = {"a_small": 1, "b_large": 50_000, "c_middle": 5_000, "d_missing": None}
    for name, rows in names.items():
        if rows:
            spark.range(rows).write.parquet(f"{workdir}/{name}")
    catalog = spark.createDataFrame([("dbo", t, "id", 1, "bigint", 19, 0, dt.date(2024, 1, 1), 0) for t in names],
                                    "schema_name string, table_name string, field_name string, position int, "
                                    "field_type string, size int, is_null int, update_date date, scale int")
    calls = []

    def tables(name):
        calls.append((name, spark.sparkContext.getLocalProperty("spark.scheduler.pool")))
        return spark.read.parquet(f"{workdir}/{name}") if names[name] else None

    settings = extract.RunSettings("r1", "job", "source", "2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-02",
                                   f"{workdir}/raw", f"{workdir}/audit", parallel=1)
    got = {r["table_name"]: r["rows_landed"] for r in extract.raw_upload_run(spark, tables, catalog, settings).collect()}
    assert got == {t: rows or 0 for t, rows in names.items()}
    assert calls[len(names):] == [(t, t) for t in ("b_large", "c_middle", "a_small", "d_missing")]


DELIVERY_SCHEMA = ("delivery_id long, line_no int, order_id long, order_line_no int, shipto_id long, product_id long, "
                   "ship_ts timestamp_ntz, qty double, value decimal(38,10), STAMP string")


def test_a_failed_night_is_made_up_by_the_next(spark, workdir):
    source = spark.createDataFrame([(1, "2024-01-01 12:00:00.0000000 +00:00"), (2, "2024-01-02 12:00:00.0000000 +00:00")],
                                   "id long, STAMP string")
    catalog = spark.createDataFrame(
        [("dbo", "t", "id", 1, "bigint", 19, 0, dt.date(2024, 1, 1), 0), ("dbo", "t", "STAMP", 2, "datetimeoffset", 7, 0, dt.date(2024, 1, 1), None)],
        "schema_name string, table_name string, field_name string, position int, field_type string, size int, is_null int, "
        "update_date date, scale int")

    def night(n, tables):
        settings = extract.RunSettings(f"r{n}", "job", "source", "2024-01-01 00:00:00", f"2024-01-0{n + 1} 00:00:00",
                                       f"2024-01-0{n + 1}", f"{workdir}/raw", f"{workdir}/audit")
        r = extract.continue_upload(spark, tables, catalog, settings).first()
        return r["lo"].day, r["rows_landed"], r["run_status"], r["bookmark"].day

    assert night(1, lambda name: None) == (1, 0, "FAILURE", 1)
    assert night(2, lambda name: source) == (1, 2, "COMPLETE", 3)
    assert night(3, lambda name: source) == (3, 0, "COMPLETE", 4)


def test_column_profile_counts_rows_nulls_and_values(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "a"), (3, "b")], "k long, s string")
    got = {r["column_name"]: tuple(r)[1:] for r in extract.raw_column_profile(df).collect()}
    assert got == {"k": (4, 0, 3.0), "s": (4, 1, 2.0)}


def test_output_audit_tells_whole_from_short_and_failed_builds(spark, workdir):
    path = f"{workdir}/out"

    def build(entity, write):
        audited_build(spark, "run", entity, spark.range(5), write, lambda: spark.read.parquet(path), path, "PARQUET", f"{workdir}/audit")

    build("whole", lambda d: d.write.mode("overwrite").parquet(path))
    build("short", lambda d: d.write.mode("overwrite").parquet(path) or spark.range(3).write.mode("overwrite").parquet(path))
    with pytest.raises(OSError):
        build("failed", lambda d: open(f"{workdir}/none/file"))
    got = spark.read.parquet(f"{workdir}/audit").select("entity_name", "status", "rows_written").collect()
    assert {tuple(r) for r in got} == {("whole", "COMPLETE", 5), ("short", "FAILURE", None), ("failed", "FAILURE", None)}
