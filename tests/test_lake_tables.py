"""Tables kept from night to night: catalog tables, extracts with changing columns, and the weekly sell-in mart."""

import datetime as dt
import decimal
import os
import uuid

import pytest
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegerType, LongType, StringType

from tradelake.plans import sellin_mart
from tradelake.plans.marts import client_sellin_weekly
from tradelake.sources.delimited import write_delimited
from tradelake.sources.lake import consolidate_parts
from tradelake.sources.raw_history import joined_type, land_with_columns, read_history
from tradelake.sources.tables import Extract, load_extracts

T = dt.datetime


def test_named_tables_append_replace_and_refuse(spark, workdir):
    database = f"lake_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{workdir}/lake'")
    catalog = spark.createDataFrame([("dbo", t, c, i) for t in ("grown", "copied") for i, c in enumerate(["id", "name"], 1)],
                                    "schema_name string, table_name string, field_name string, position int")

    def night(n, rows, columns="id long, name string"):
        out = []
        for table, method in (("grown", "DELTA"), ("copied", "FULL")):
            path = f"{workdir}/staged/{n}/{table}"
            spark.createDataFrame(rows, columns).write.parquet(path)
            out.append(Extract(table, path, method))
        got = load_extracts(spark, database, out, catalog, f"2024-01-0{n} 00:00:00", f"{workdir}/log")
        return {r["table_name"]: tuple(r)[2:] for r in got.collect()}

    assert night(1, [(1, "a")], "name long, id string") == {"grown": ("REFUSED", 0, 0), "copied": ("REFUSED", 0, 0)}
    assert night(2, [(1, "a"), (1, "a")]) == {"grown": ("LOADED", 2, 2), "copied": ("LOADED", 2, 2)}
    assert night(3, [(2, "b")]) == {"grown": ("LOADED", 1, 3), "copied": ("LOADED", 1, 1)}
    assert night(4, [(2, "b")], "id long, Name string") == {"grown": ("REFUSED", 0, 3), "copied": ("REFUSED", 0, 1)}
    assert night(5, [(2, "b", 1)], "id long, name string, more int") == {"grown": ("REFUSED", 0, 3), "copied": ("REFUSED", 0, 1)}
    rows = spark.table(f"{database}.grown").orderBy("id").collect()
    assert [(r["id"], r["ingestion_ts"]) for r in rows] == [(1, T(2024, 1, 2)), (1, T(2024, 1, 2)), (2, T(2024, 1, 3))]
    assert all(r["src_file"].startswith("part-") for r in rows)
    assert spark.read.parquet(f"{workdir}/log").count() == 6


def test_columns_added_dropped_and_widened_over_three_nights(spark, workdir):
    nights = [("2024-01-01", [(1, "\\N x\n")], "n int, text string"), ("2024-01-02", [("b", 2, 1.5)], "text string, n int, added double"),
              ("2024-01-03", [(2**40, decimal.Decimal("1.25"))], "n long, price decimal(5,2)")]
    for day, rows, schema in nights:
        land_with_columns(spark.createDataFrame(rows, schema), f"{workdir}/t", day)
    got = read_history(spark, f"{workdir}/t")
    assert got.schema["n"].dataType == LongType()
    assert sorted(tuple(r[c] for c in ("load_date", "n", "text", "added", "price")) for r in got.collect()) == [
        (dt.date(2024, 1, 1), 1, "\\N x\n", None, None), (dt.date(2024, 1, 2), 2, "b", 1.5, None),
        (dt.date(2024, 1, 3), 2**40, None, None, decimal.Decimal("1.25"))]
    land_with_columns(spark.createDataFrame([("one",)], "n string"), f"{workdir}/t", "2024-01-04")
    with pytest.raises(ValueError, match="column n"):
        read_history(spark, f"{workdir}/t")


def test_types_join_only_without_loss():
    assert joined_type(IntegerType(), LongType()) == LongType() and joined_type(FloatType(), IntegerType()) == DoubleType()
    assert joined_type(DecimalType(10, 2), IntegerType()) == DecimalType(12, 2)
    assert joined_type(DecimalType(10, 2), DecimalType(10, 4)) == DecimalType(12, 4)
    for a, b in ((LongType(), DoubleType()), (DecimalType(38, 10), DecimalType(38, 0)), (StringType(), IntegerType())):
        with pytest.raises(ValueError, match="without loss"):
            joined_type(a, b)


def test_only_changed_weeks_are_written_again(spark, workdir):
    def line(i, day, qty, known):
        return (i, 1, None, None, 2, 9, day, qty, decimal.Decimal(1), f"{known} 00:00:00.0000000 +00:00")

    rows = [line(1, T(2024, 1, 2), 1.0, "2024-01-03"), line(2, T(2024, 1, 9), 2.0, "2024-01-10"), line(3, T(2024, 1, 16), 3.0, "2024-01-17"),
            line(1, T(2024, 1, 17), 5.0, "2024-02-10"),  # corrected: moves to another week and leaves its own empty
            line(4, T(2024, 1, 23), 7.0, "2024-02-11")]  # late
    deliveries = spark.createDataFrame(rows, "delivery_id long, line_no int, order_id long, order_line_no int, shipto_id long, "
                                             "product_id long, ship_ts timestamp_ntz, qty double, value decimal(38,10), STAMP string")
    nodes = spark.createDataFrame([(1, None, "CLIENT", 1), (2, 1, "SHIPTO", 0)], "node_id long, parent_id long, node_type string, is_client int")

    def files():
        return {week: sorted(f for f in os.listdir(f"{workdir}/mart/{week}") if f.startswith("part"))
                for week in os.listdir(f"{workdir}/mart") if "=" in week}

    sellin_mart.refresh_sellin_mart(spark, deliveries, nodes, workdir, "2024-02-01 00:00:00")
    before = files()
    sellin_mart.refresh_sellin_mart(spark, deliveries, nodes, workdir, "2024-03-01 00:00:00")
    after = files()
    assert [w for w in sorted(before) if before[w] == after[w]] == ["week_start=2024-01-08"]
    got = sellin_mart.read_sellin_mart(spark, workdir)
    whole = client_sellin_weekly(deliveries, nodes)
    assert sorted(got.drop("built_ts").collect()) == sorted(whole.select(*got.columns[:-1]).collect())
    assert {r["week_start"].day: r["built_ts"].month for r in got.collect()} == {8: 2, 15: 3, 22: 3}


@pytest.mark.parametrize("text", ["x", "line\nbreak", " "])
def test_compacted_files_are_read_in_pieces_where_rows_keep_to_lines(spark, workdir, text):
    rows = spark.range(3000).selectExpr("id", f"'{text}' AS s").repartition(6)
    write_delimited(rows, f"{workdir}/parts")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = consolidate_parts(spark, f"{workdir}/parts/part-*", f"{workdir}/out", 2, rows.schema)
        pieces = got.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len([n for n in os.listdir(f"{workdir}/out") if n.startswith("part-")]) == 2
    assert sorted(map(tuple, got.collect())) == [(i, text) for i in range(3000)]
    assert pieces > 2 if text == "x" else pieces == 2
