"""Delimited text, landing, reloads, replication, archives and message round trips."""

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F
from tradelake.sources.delimited import read_delimited, write_delimited
from tradelake.sources.lake import (
    append_select,
    archive_snapshot,
    archive_summary,
    copy_target,
    land_raw,
    read_raw_zone,
    reload_tables,
    replicate_datasets,
)
from tradelake.sources.messages import decode_value, publish_messages, read_messages, to_messages
from tradelake.sources.state import append_events, latest_groups, latest_state, read_events

SCHEMA = "id long, s string, ts timestamp_ntz, d decimal(38,10)"
NASTY = ["", None, " a ", 'q"uote', "back\\slash", "x\x01y", "NA", "null", "line\nbreak", "cr\r\nlf", "\t", '""']


def _rows():
    return [(i, v, dt.datetime(2024, 1, 1, 12, 0, 0, i * 1000 + 7), decimal.Decimal("-1.0000000001"))
            for i, v in enumerate(NASTY)]


def test_delimited_round_trip_is_lossless(spark, workdir):
    df = spark.createDataFrame(_rows(), SCHEMA)
    write_delimited(df, f"{workdir}/out", files=3)
    back = read_delimited(spark, f"{workdir}/out", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    write_delimited(df.limit(2), f"{workdir}/out")
    assert read_delimited(spark, f"{workdir}/out", df.schema).count() == 2


def test_land_raw_rerun_replaces_only_its_date(spark, workdir):
    df = spark.createDataFrame(_rows(), SCHEMA)
    root = f"{workdir}/raw"
    land_raw(df, root, "2024-01-01", "dbo", "t", "DELTA")
    land_raw(df.limit(3), root, "2024-01-02", "dbo", "t", "DELTA")
    land_raw(df.where(F.lit(False)), root, "2024-01-01", "dbo", "t", "DELTA")
    back = read_raw_zone(spark, root, df.schema)
    counts = {str(r["load_date"]): r["count"] for r in back.groupBy("load_date").count().collect()}
    assert counts == {"2024-01-02": 3}
    assert {r["entity"] for r in back.collect()} == {"t"}


def test_reload_replaces_target_rows(spark, workdir):
    df = spark.createDataFrame(_rows(), SCHEMA)
    write_delimited(df, f"{workdir}/src/a", files=2)
    df.limit(2).write.parquet(f"{workdir}/db/a")
    res = reload_tables(spark, [(f"{workdir}/src/a", f"{workdir}/db/a"), (f"{workdir}/missing", f"{workdir}/db/b")],
                        {"a": df.schema, "b": df.schema})
    assert (res[0].rows_loaded, res[0].matches) == (len(NASTY), True)
    assert res[1].matches is False and res[1].rows_loaded is None


def test_replicate_names_target_by_tail(spark, workdir):
    assert copy_target("abfss://c@acct/a/b/c", "/x", 2) == "/x/b/c"
    df = spark.createDataFrame(_rows(), SCHEMA)
    df.write.parquet(f"{workdir}/remote/one/two")
    res = replicate_datasets(spark, [(f"{workdir}/remote/one/two", "PARQUET", 2)], f"{workdir}/local")
    assert res[0].status == "COMPLETE" and res[0].dst_path == f"{workdir}/local/one/two"


def test_archive_rerun_replaces_date_even_when_empty(spark, workdir):
    df = spark.createDataFrame(_rows(), SCHEMA)
    archive_snapshot({"t": df}, f"{workdir}/arch", "2024-01-01")
    archive_snapshot({"t": df}, f"{workdir}/arch", "2024-01-02")
    archive_snapshot({"t": df.where(F.lit(False))}, f"{workdir}/arch", "2024-01-01")
    got = {str(r["archive_date"]): r["rows_archived"] for r in archive_summary(spark, f"{workdir}/arch").collect()}
    assert got == {"2024-01-01": 0, "2024-01-02": len(NASTY)}


def test_append_select_reads_table_before_statement(spark, workdir):
    df = spark.createDataFrame([(1, None), (2, "x"), (3, None)], "id int, p string")
    df.write.parquet(f"{workdir}/t")
    append_select(spark, f"{workdir}/t", "p IS NULL")
    assert sorted(r["id"] for r in spark.read.parquet(f"{workdir}/t").collect()) == [1, 1, 2, 3, 3]


def test_state_adds_up_the_events_of_all_runs(spark, workdir):
    schema, path = "k int, v string", f"{workdir}/state"
    rows = lambda *r: spark.createDataFrame(r, schema)
    assert read_events(spark, path, schema).count() == 0
    append_events(rows((1, "a"), (2, "b")), path, "run-1")
    append_events(rows((2, "c"), (3, "x")), path, "run-2")
    append_events(rows((2, "c"), (2, "d")), path, "run-2")  # repeated
    assert sorted(read_events(spark, path, schema).collect()) == [(1, "a"), (2, "b"), (2, "c"), (2, "d")]
    assert sorted(latest_state(spark, path, schema, ["k"], [F.col("v").desc()]).collect()) == [(1, "a"), (2, "d")]
    assert sorted(latest_groups(spark, path, schema, "k").collect()) == [(1, "a"), (2, "c"), (2, "d")]


def test_messages_round_trip(spark, workdir):
    schema = "id long, kind string, ts timestamp_ntz, done timestamp_ntz"
    df = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 1, 1, 2, 3), None),
                                (2, 'q"', dt.datetime(2024, 1, 1, 1, 2, 3, 500), dt.datetime(2024, 2, 1))], schema)
    msgs = to_messages(df, "id", "t")
    values = {r["key"]: r["value"] for r in msgs.collect()}
    assert '"ts":"2024-01-01 01:02:03"' in values["1"] and '"ts":"2024-01-01 01:02:03.000500"' in values["2"]
    publish_messages(msgs, f"{workdir}/sink", batch_id="b1")
    publish_messages(msgs, f"{workdir}/sink", batch_id="b1")
    back = decode_value(read_messages(spark, f"{workdir}/sink"), df.schema)
    assert sorted(back.drop("key").collect()) == sorted(df.collect())


def test_landing_layouts():
    from tradelake.sources.lake import landing_path

    assert landing_path("/r/", "2024-01-01", "dbo", "t", "FULL") == "/r/2024-01-01/dbo/t/FULL"
    assert landing_path("/r", "2024-01-01", "dbo", "t", "FULL", "current") == "/r/t"
    assert landing_path("/r", "2024-01-01", "dbo", "t", "FULL", "flat") == "/r/dbo.t"


def test_text_like_the_null_marker_survives(spark, workdir):
    rows = [("\\N",), ("\\\\N",), ("\\",), (None,), ("",), ("a\\N",)]
    write_delimited(spark.createDataFrame(rows, "s string"), f"{workdir}/n")
    assert sorted(map(str, read_delimited(spark, f"{workdir}/n", "s string").collect())) == sorted(map(str, spark.createDataFrame(rows, "s string").collect()))


def _size(path):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(path) for f in files)
