"""Continuous intake of baseline files that arrive late, twice, broken or under odd names."""

import datetime as dt
import os
import shutil

from tradelake.sources.delimited import write_delimited
from tradelake.streaming import intake


def test_each_file_is_taken_once_in_any_order(spark, workdir):
    week, folder = dt.datetime(2024, 1, 1), f"{workdir}/intake"
    os.makedirs(folder)

    def arrive(name, rows, schema=intake.FILE_SCHEMA):
        part = f"{workdir}/made/{len(os.listdir(workdir))}-{name.encode().hex()}-{len(rows)}"
        write_delimited(spark.createDataFrame(rows, schema), part, files=1)
        made = [n for n in os.listdir(part) if n.startswith("part-")]
        shutil.copy(f"{part}/{made[0]}", f"{folder}/{name}")

    def row(file, product, qty, day):
        return (file, product, 1, week, qty, 1, dt.datetime(2024, 2, day))

    def run():
        intake.baseline_intake_stream(spark, folder, f"{workdir}/out", f"{workdir}/archive", f"{workdir}/checkpoint", 2)

    arrive("new [1]+a b.csv", [row("new", 1, 5.0, 9), row("new", 1, 5.0, 9), row("new", 1, 4.0, 8), row("new", 2, None, 9)])
    arrive("notes.txt", [row("notes", 7, 1.0, 1)])
    run()
    # Made up for the test: an older file comes late, one has other columns, one holds text for a date,
    # and a name comes again with other rows.
    arrive("old.csv.gone", [row("old", 1, 1.0, 1), row("old", 3, 1.0, 1)])
    arrive("broken.csv", [("x", "y")], "a string, b string")
    texts = intake.FILE_SCHEMA
    for kind in ("bigint", "timestamp_ntz", "double", "int"):
        texts = texts.replace(f" {kind}", " string")
    arrive("damaged.csv", [("damaged", "4", "1", "x", "1", "1", "x")], texts)
    arrive("new [1]+a b.csv", [row("again", 1, 99.0, 28)])
    run()
    run()
    got = {r["product_id"]: (r["qty"], r["source_name"], r["n_files"]) for r in intake.taken_baseline(spark, f"{workdir}/out").collect()}
    assert got == {1: (5.0, "new [1]+a b.csv", 2), 2: (None, "new [1]+a b.csv", 1), 3: (1.0, "old.csv.gone", 1)}
    files = {r["source_name"]: (r["status"], r["error"]) for r in intake.taken_files(spark, f"{workdir}/out").collect()}
    assert files == {"new [1]+a b.csv": ("SUCCESS", None), "old.csv.gone": ("SUCCESS", None),
                     "broken.csv": ("FAILURE", "other columns"), "damaged.csv": ("FAILURE", "1 unreadable rows")}
    assert sorted(n for n in os.listdir(f"{workdir}/archive") if not n.startswith(".")) == sorted(files)
    assert os.path.exists(f"{folder}/notes.txt")


def test_many_files_are_read_together(spark, workdir):
    week, names, made = dt.datetime(2024, 1, 1), [f"f{i:02}" for i in range(12)], []
    rows = spark.createDataFrame([(n, i, 1, week, 1.0, 1, week) for i, n in enumerate(names)], intake.FILE_SCHEMA)
    write_delimited(rows.selectExpr("*", "file_name AS part"), f"{workdir}/parts", file_of="part")
    os.makedirs(f"{workdir}/intake")
    for arrived in (names[:2], names[2:]):
        for name in arrived:
            part = next(p for p in os.listdir(f"{workdir}/parts/part={name}") if p.startswith("part-"))
            shutil.copy(f"{workdir}/parts/part={name}/{part}", f"{workdir}/intake/{name}.csv")
        before = spark.sparkContext.emptyRDD().id()
        intake.baseline_intake_stream(spark, f"{workdir}/intake", f"{workdir}/out", f"{workdir}/archive", f"{workdir}/checkpoint")
        made.append(spark.sparkContext.emptyRDD().id() - before)
    assert intake.taken_baseline(spark, f"{workdir}/out").count() == 12
    # Ten files take about as many datasets as two.
    assert made[1] < 1.5 * made[0]
