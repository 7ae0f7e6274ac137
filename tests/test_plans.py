"""Decisions and invariants of the plans, on small rows built here (some odd on purpose)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tradelake.operators.multiset import same_multiset
from tradelake.plans import audit, baseline, catalog, extract, marts, promo, scenario
from tradelake.plans.catalog import ColumnRule
from tradelake.plans.current import current_promo_products, current_promos
from tradelake.session import read_table

T = dt.datetime

CATALOG = ("schema_name string, table_name string, field_name string, position int, field_type string, "
           "size int, is_null int, update_date date, scale int")


def _catalog(spark, rows):
    return spark.createDataFrame([(*r, dt.date(2024, 1, 1), None) for r in rows], CATALOG)


def test_manifest_groups_interleaved_rows_and_reads_stamp_case_sensitively(spark):
    cat = _catalog(spark, [("dbo", "a", "STAMP", 2, "datetimeoffset", 7, 0), ("dbo", "b", "stamp", 2, "datetimeoffset", 7, 1),
                           ("dbo", "a", "Id", 1, "bigint", 19, 0), ("dbo", "b", "Id", 1, "bigint", 19, 0),
                           ("sys", "x", "Id", 1, "bigint", 19, 0), ("dbo", "a", "Name", 3, "nvarchar", 50, 1)])
    m = {r["table_name"]: r for r in catalog.extract_manifest(cat).collect()}
    assert set(m) == {"a", "b"}
    assert m["a"]["columns"] == ["Id", "STAMP", "Name", "#QCCount"] and m["a"]["method"] == "DELTA"
    assert m["b"]["method"] == "FULL" and m["b"]["n_columns"] == 2
    assert catalog.extract_manifest(cat, ["b"]).where("table_name = 'b'").first()["method"] == "DELTA"


def test_normalize_follows_catalog_types_exactly(spark):
    rules = [ColumnRule("n", "nvarchar", 10, None, True), ColumnRule("v", "varchar", 10, None, True),
             ColumnRule("STAMP", "datetimeoffset", 7, None, False), ColumnRule("c", "datetimeoffset", 7, None, True)]
    df = spark.createDataFrame([("a\r\nb", "c\nd", "2022-07-25 10:00:00.0000000 +03:00",
                                 "2022-07-25 10:00:00.0000000 -05:00", 5)],
                               "n string, v string, STAMP string, c string, other int")
    r = catalog.normalize_columns(df, rules).first()
    assert (r["n"], r["v"], r["STAMP"], r["c"], r["other"]) == ("ab", "c\nd", T(2022, 7, 25, 7), T(2022, 7, 25, 7), 5)


def test_stamp_window_keeps_both_ends_and_drops_null(spark):
    df = spark.createDataFrame([(1, "2024-01-01 03:00:00.0000000 +03:00"), (2, "2024-01-31 23:59:59.0000000 +00:00"),
                                (3, "2024-02-01 00:00:00.0000001 +00:00"), (4, None), (5, "2023-12-31 20:59:59.0000000 -03:00")],
                               "id int, STAMP string")
    got = sorted(r["id"] for r in extract.stamp_window(df, "2024-01-01 00:00:00", "2024-01-31 23:59:59").collect())
    assert got == [1, 2]


def test_retention_keeps_age_at_limit(spark):
    df = spark.createDataFrame([(T(2024, 6, 28, 23),), (T(2024, 6, 27, 1),), (T(2024, 7, 5),)], "ts timestamp_ntz")
    kept = sorted(r["ts"] for r in audit.retained(df, "ts", "2024-06-30", 2).collect())
    assert kept == [T(2024, 6, 28, 23), T(2024, 7, 5)]


def _bus(spark, rows):
    # Made-up broker messages for the test.
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, msg_ts timestamp_ntz, key string, value string")


def test_results_split_and_audits(spark):
    ok = '{"Schema": "dbo", "EntityName": "a", "Result": true, "Duration": "12"}'
    bad = '{"Schema": "dbo", "EntityName": "b", "Result": false, "Duration": "7"}'
    bus = _bus(spark, [("extract-result", 0, 1, T(2024, 1, 1), '"r1"', f"{ok}||{bad}|"),
                       ("extract-result", 0, 1, T(2024, 1, 1), '"r1"', f"{ok}||{bad}|"),
                       ("extract-result", 0, 2, T(2024, 1, 2), '"r2"', f"{ok}|{{broken"),
                       ("extract-result", 0, 3, T(2024, 1, 3), '"r3"', None)])
    flat = audit.flatten_results(bus)
    rows = sorted((r["offset"], r["piece_no"], r["entity_name"], r["parsed"]) for r in flat.collect())
    assert rows == [(1, 1, "a", True), (1, 2, "b", True), (2, 1, "a", True), (2, 2, None, False)]
    manifest = [("dbo", "a"), ("dbo", "b")]
    ent = audit.audit_entities(flat, audit.run_ids(bus), manifest)
    got = {(r["run_id"], r["entity_name"]): (r["status"], r["duration_ms"], r["results"]) for r in ent.collect()}
    assert got[("r1", "a")] == ("COMPLETE", 12, 1) and got[("r1", "b")] == ("FAILURE", 7, 1)
    assert got[("r2", "b")] == ("PROCESS", 0, 0) and got[("r3", "a")] == ("PROCESS", 0, 0)
    runs = {r["run_id"]: r for r in audit.audit_runs(ent, bus).collect()}
    assert runs["r1"]["status"] == "FAILURE" and runs["r2"]["n_failed"] == 1
    empty = audit.audit_runs(audit.audit_entities(flat, audit.run_ids(bus), []), bus)
    assert {r["status"] for r in empty.collect()} == {"COMPLETE"}
    state = spark.createDataFrame([("other", "src", T(2020, 1, 1), "x")], audit.BOOKMARK_SCHEMA)
    moved = {r["job"]: r for r in audit.advance_bookmark(state, audit.audit_runs(ent, bus), "j", "s",
                                                         "2023-12-31 00:00:00").collect()}
    assert moved["j"]["bookmark"] == T(2023, 12, 31) and moved["j"]["last_run_id"] is None
    assert moved["other"]["bookmark"] == T(2020, 1, 1)
    good = audit.audit_runs(audit.audit_entities(flat, audit.run_ids(bus), [("dbo", "a")]), bus)
    moved = audit.advance_bookmark(state, good, "j", "s", "2023-12-31 00:00:00").where("job = 'j'").first()
    assert moved["bookmark"] == T(2024, 1, 2) and moved["last_run_id"] == "r2"


def test_upsert_modes(spark):
    schema = "k int, v double"
    target = spark.createDataFrame([(1, 1.0), (2, 2.0)], schema)
    changes = spark.createDataFrame([(2, None), (3, 3.0)], schema)
    both = dict(baseline.upsert(target, changes, ["k"], "both").collect())
    assert both == {1: 1.0, 2: None, 3: 3.0}
    assert dict(baseline.upsert(target, changes, ["k"], "update").collect()) == {1: 1.0, 2: None}
    assert dict(baseline.upsert(target, changes, ["k"], "insert").collect()) == {1: 1.0, 2: 2.0, 3: 3.0}
    assert dict(baseline.upsert(target, changes.where(F.lit(False)), ["k"]).collect()) == {1: 1.0, 2: 2.0}
    with pytest.raises(ValueError):
        baseline.upsert(target, changes, ["k"], "merge")


def test_support_allocations_add_up(spark):
    promos = spark.createDataFrame([(p, None, 9, 2024, T(2024, 1, 1), T(2024, 2, 1), "B", 1, 5, 10.0, d, "n", None,
                                     "2024-01-01 00:00:00.0000000 +00:00") for p, d in ((1, 0), (2, 0), (3, 1))],
                                   "promo_id long, scenario_id long, client_id long, budget_year int, start_ts timestamp_ntz, "
                                   "end_ts timestamp_ntz, brand string, size_min int, size_max int, uplift_pct double, "
                                   "disabled int, name string, created_at string, STAMP string")
    pp = spark.createDataFrame([(1, None, 10, 30.0, None, 0, T(2024, 1, 1)), (2, None, 10, 10.0, None, 0, T(2024, 1, 1))],
                               "promo_id long, scenario_id long, product_id long, plan_qty double, correction_qty double, "
                               "disabled int, STAMP timestamp_ntz")
    import decimal
    sup = spark.createDataFrame([(100, None, 9, 2024, "d", decimal.Decimal("100.00"), [1, 2, 2, 3, 99, None]),
                                 (101, None, 9, 2024, "d", decimal.Decimal("9.00"), [3]),
                                 (102, None, 9, 2024, "d", decimal.Decimal("6.00"), [])],
                                "support_id long, scenario_id long, client_id long, budget_year int, support_type string, "
                                "cost decimal(18,2), promo_ids array<long>").withColumn("STAMP", F.lit(T(2024, 1, 1)))
    got = {(r["support_id"], r["promo_id"]): r["allocated"] for r in promo.allocate_support(sup, promos, pp).collect()}
    assert got == {(100, 1): 75.0, (100, 2): 25.0}


def test_actuals_count_whole_days_of_the_period_only(spark):
    import decimal
    promos = spark.createDataFrame([(p, None, 9, 2024, a, b, "B", 1, 5, 10.0, 0, "n", None,
                                     "2024-01-01 00:00:00.0000000 +00:00") for p, a, b in (
        (1, T(2024, 3, 1, 10), T(2024, 3, 3, 8)), (2, T(2024, 3, 5), T(2024, 3, 2)), (3, T(2024, 3, 1), None))],
        "promo_id long, scenario_id long, client_id long, budget_year int, start_ts timestamp_ntz, "
        "end_ts timestamp_ntz, brand string, size_min int, size_max int, uplift_pct double, "
        "disabled int, name string, created_at string, STAMP string")
    pp = spark.createDataFrame([(p, None, 10, 1.0, None, 0, T(2024, 1, 1)) for p in (1, 2, 3)],
                               "promo_id long, scenario_id long, product_id long, plan_qty double, correction_qty double, "
                               "disabled int, STAMP timestamp_ntz")
    nodes = spark.createDataFrame([(9, None, "CLIENT", 1), (500, 9, "SHIPTO", 0)],
                                  "node_id long, parent_id long, node_type string, is_client int")
    stamp = "2024-01-01 00:00:00.0000000 +00:00"
    shipped = [(1, T(2024, 2, 29, 23), 1.0), (2, T(2024, 3, 1, 0), 2.0), (3, T(2024, 3, 3, 23, 59), 4.0),
               (4, T(2024, 3, 4), 8.0)]   # the day before, the first and last day, the day after
    deliveries = spark.createDataFrame(
        [(d, 1, None, None, 500, 10, ts, q, decimal.Decimal(q), stamp) for d, ts, q in shipped],
        "delivery_id long, line_no int, order_id long, order_line_no int, shipto_id long, product_id long, "
        "ship_ts timestamp_ntz, qty double, value decimal(38,10), STAMP string")
    got = {r["promo_id"]: (r["actual_qty"], float(r["actual_value"]))
           for r in promo.promo_actuals(promos, pp, deliveries, nodes).collect()}
    assert got == {1: (6.0, 6.0), 2: (0.0, 0.0), 3: (0.0, 0.0)}


def test_rates_pick_the_latest_valid_condition_client_first(spark):
    promos = spark.createDataFrame([(p, None, c, 2024, T(2024, 3, 1), T(2024, 4, 1), "B", 1, 5, 10.0, 0, "n", None,
                                     "2024-01-01 00:00:00.0000000 +00:00") for p, c in ((1, 9), (2, 8))],
                                   "promo_id long, scenario_id long, client_id long, budget_year int, start_ts timestamp_ntz, "
                                   "end_ts timestamp_ntz, brand string, size_min int, size_max int, uplift_pct double, "
                                   "disabled int, name string, created_at string, STAMP string")
    rows = [
        (1, "COGS", None, 9, 2024, T(2024, 1, 1), 0.1, T(2024, 1, 1)),
        (2, "COGS", None, 9, 2024, T(2024, 2, 1), 0.2, T(2024, 1, 1)),   # same start as 3, loaded earlier
        (3, "COGS", None, 9, 2024, T(2024, 2, 1), 0.3, T(2024, 1, 5)),
        (4, "COGS", None, 9, 2024, T(2024, 3, 2), 0.4, T(2024, 1, 9)),   # starts after the promotion
        (5, "COGS", None, 9, 2024, None, 0.5, T(2024, 1, 9)),            # no start: never valid
        (6, "COGS", None, None, 2024, T(2024, 1, 1), 0.6, T(2024, 1, 1)),  # default
        (7, "TI", None, None, 2024, T(2024, 1, 1), 0.7, T(2024, 1, 1)),
        (8, "TI", None, None, 2024, T(2024, 2, 1), None, T(2024, 1, 1)),   # no value: ignored
        (9, "RA", None, None, 2023, T(2023, 1, 1), 0.9, T(2023, 1, 1)),    # other budget year
    ]
    cond = spark.createDataFrame(rows, "cond_id long, kind string, product_id long, client_id long, budget_year int, "
                                       "valid_from timestamp_ntz, value double, loaded_ts timestamp_ntz")
    got = {(r["promo_id"], r["kind"]): (r["rate"], r["source"]) for r in promo.apply_rates(promos, cond).collect()}
    assert got == {(1, "COGS"): (0.3, "CLIENT"), (1, "TI"): (0.7, "DEFAULT"), (1, "RA"): (None, None),
                   (1, "SHOPPER"): (None, None), (2, "COGS"): (0.6, "DEFAULT"), (2, "TI"): (0.7, "DEFAULT"),
                   (2, "RA"): (None, None), (2, "SHOPPER"): (None, None)}


def test_scenario_collision_fails_with_no_rows(spark):
    schema = ("promo_id long, scenario_id long, client_id long, budget_year int, start_ts timestamp_ntz, "
              "end_ts timestamp_ntz, brand string, size_min int, size_max int, uplift_pct double, disabled int, "
              "name string, created_at string, STAMP string")
    stamp = "2024-01-01 00:00:00.0000000 +00:00"
    rows = [(1, None, 5, 2024, T(2024, 1, 1), None, None, None, None, None, 0, "n", None, stamp),
            (1_000_001, None, 6, 2024, T(2024, 1, 1), None, None, None, None, None, 0, "n", None, stamp),
            (1, 1, 5, 2024, T(2024, 1, 1), None, None, None, None, None, 0, "n", None, stamp)]
    promos = spark.createDataFrame(rows, schema)
    pp = spark.createDataFrame([], "promo_id long, scenario_id long, product_id long, plan_qty double, "
                                   "correction_qty double, disabled int, STAMP timestamp_ntz")
    sup = spark.createDataFrame([], "support_id long, scenario_id long, client_id long, budget_year int, "
                                    "support_type string, cost decimal(18,2), promo_ids array<long>, STAMP timestamp_ntz")
    merged = scenario.merge_scenario(promos, pp, sup, 2024, [1])
    assert not merged.ok and merged.promos.count() == 0
    ok = scenario.merge_scenario(promos, pp, sup, 2024, [1], shift=10)
    assert ok.ok and [r["promo_id"] for r in ok.promos.collect()] == [11]
    replaced = {(r["promo_id"], r["origin"]): r["disabled"] for r in
                scenario.replace_scenario(promos, ok, 2024).collect()}
    assert replaced == {(1, "LIVE"): 1, (1_000_001, "LIVE"): 0, (11, "SCENARIO"): 0}


def test_published_scenario_tables_are_complete(spark, data_root, workdir):
    promos, products, supports = (read_table(spark, f"{data_root}/sf0.01", t) for t in ("promos", "promo_products", "supports"))
    merged = scenario.merge_scenario(promos, products, supports, 2023, [1, 2])
    assert merged.ok
    scenario.publish_scenario(spark, workdir, promos, products, supports, merged, 2023)
    live = spark.read.parquet(f"{workdir}/promos")
    assert set(promos.columns) - {"scenario_id"} | {"origin"} == set(live.columns)
    hit = {r[0] for r in merged.promos.select("client_id").distinct().collect()} - {None}
    before = {r["promo_id"]: r for r in current_promos(promos).collect()}
    gone = {i for i, r in before.items() if r["client_id"] in hit and r["budget_year"] == 2023}
    after = {r["promo_id"]: r for r in live.where("origin = 'LIVE'").collect()}
    assert gone and after.keys() == before.keys()
    for i, r in before.items():
        assert {**r.asDict(), "disabled": 1 if i in gone else r["disabled"], "origin": "LIVE"} == after[i].asDict()
    flags = {(r["promo_id"], r["product_id"]): r["disabled"] for r in current_promo_products(products).collect()}
    kept = spark.read.parquet(f"{workdir}/promo_products").where("origin = 'LIVE'").collect()
    assert len(kept) == len(flags)
    assert all(r["disabled"] == (1 if r["promo_id"] in gone else flags[r["promo_id"], r["product_id"]]) for r in kept)
    assert spark.read.parquet(f"{workdir}/corrections").count() and spark.read.parquet(f"{workdir}/support_promos").count()


def test_nightly_baseline_applies_pending_files_in_order(spark):
    key = (1, 2, T(2024, 1, 1))
    rows = [("done.dat", *key, 5.0, 1, T(2024, 1, 1)), ("late.dat", *key, 7.0, 1, T(2024, 1, 2)),
            ("early.dat", *key, None, 0, T(2024, 3, 1)), ("late.dat", 9, 9, T(2024, 1, 1), 3.0, 1, T(2024, 1, 2)),
            ("unregistered.dat", *key, 99.0, 1, T(2025, 1, 1))]
    b = spark.createDataFrame(rows, "file_name string, product_id long, client_id long, week_start timestamp_ntz, "
                                    "qty double, need_processing int, loaded_ts timestamp_ntz")
    ledger = spark.createDataFrame([("done.dat", "BASELINE", T(2023, 1, 1), False),
                                    ("early.dat", "BASELINE", T(2024, 1, 5), True),
                                    ("late.dat", "BASELINE", T(2024, 1, 6), True)],
                                   "file_name string, interface_name string, registered_ts timestamp_ntz, pending boolean")
    final = {(r["product_id"]): (r["qty"], r["file_name"]) for r in baseline.nightly_baseline(b, ledger).collect()}
    assert final == {1: (7.0, "late.dat"), 9: (3.0, "late.dat")}
    splits = {(r["file_name"], r["product_id"]): (r["previous_qty"], r["tag"])
              for r in baseline.nightly_splits(b, ledger).collect()}
    assert splits == {("early.dat", 1): (5.0, "CHANGED"), ("late.dat", 1): (None, "CHANGED"),
                      ("late.dat", 9): (None, "NEW")}


def test_an_open_end_adds_no_weeks_and_bounds_are_exact(spark):
    pairs = spark.createDataFrame([(1, 5, 9, T(2024, 1, 3), T(9999, 12, 31)), (2, 5, 9, T(2024, 1, 9), T(2024, 1, 10)),
                                   (3, 5, 9, T(2030, 1, 1), T(2031, 1, 1))],
                                  "promo_id long, product_id long, client_id long, start_ts timestamp_ntz, end_ts timestamp_ntz")
    facts = spark.createDataFrame([(9, 5, T(2024, 1, d).date()) for d in range(1, 21)], "client_id long, product_id long, _day date")
    met = promo.in_period(pairs, facts, facts.agg(F.min("_day"), F.max("_day")))
    assert {r["promo_id"]: r["count"] for r in met.groupBy("promo_id").count().collect()} == {1: 18, 2: 2}


def test_results_with_other_types_do_not_parse(spark):
    """The pieces are made up for the test; only the first has every field in its type."""
    pieces = ['{"Schema": "dbo", "EntityName": "a", "Result": true, "Duration": "12"}',
              '{"Schema": "dbo", "EntityName": "a", "Result": true, "Duration": 12}',
              '{"Schema": 5, "EntityName": "a", "Result": true, "Duration": "12"}',
              '{"Schema": "dbo", "EntityName": "a", "Result": "true", "Duration": "12"}', '["dbo"]', '{"Schema": "dbo"', "7"]
    bus = spark.createDataFrame([("extract-result", 0, 1, T(2024, 1, 1), '"r"', "|".join(pieces))],
                                "topic string, partition int, offset bigint, msg_ts timestamp_ntz, key string, value string")
    got = {r["piece_no"]: (r["schema_name"], r["duration_ms"], r["parsed"]) for r in audit.flatten_results(bus).collect()}
    assert got == {1: ("dbo", 12, True), **{k: (None, None, False) for k in range(2, 8)}}


def test_products_without_a_quantity_have_no_estimate(spark):
    deliveries = spark.createDataFrame([], "delivery_id long, line_no int, order_id long, order_line_no int, shipto_id long, product_id long, "
                                           "ship_ts timestamp_ntz, qty double, value decimal(38,10), STAMP string")
    base = spark.createDataFrame([("f", 1, 1, T(2024, 9, 2), None, 0, T(2024, 1, 1)), ("f", 2, 1, T(2024, 9, 2), 3.0, 0, T(2024, 1, 1))],
                                 "file_name string, product_id long, client_id long, week_start timestamp_ntz, qty double, "
                                 "need_processing int, loaded_ts timestamp_ntz")
    assert [tuple(r) for r in marts.year_end_estimate(deliveries, base, 2024, "2024-07-01").collect()] == [(2, 2024, 0.0, 3.0, 3.0)]


def test_staged_scenario_keeps_corrections_and_links(spark, data_root, workdir):
    promos, products, supports = (read_table(spark, f"{data_root}/sf0.01", t) for t in ("promos", "promo_products", "supports"))
    merged = scenario.merge_scenario(promos, products, supports, 2023, [1, 2])
    staged = scenario.stage_scenario(spark, workdir, merged, read_table(spark, f"{data_root}/sf0.01", "materials"))
    for name in ("promos", "rows", "promo_products", "supports"):
        assert same_multiset(getattr(merged, name), getattr(staged, name)), name
    kept = merged.promo_products.where("correction_qty IS NOT NULL")
    assert spark.read.parquet(f"{workdir}/corrections").count() == kept.count() > 0
    assert spark.read.parquet(f"{workdir}/support_promos").count() > 0


@pytest.fixture()
def one_promotion(spark, data_root, workdir):
    """Made-up tables: a rule over products 1 to 50 (5 has two sizes), of which its client has a baseline for 3 and 4 and got 6."""
    day, stamp = T(2024, 1, 10), "2024-01-01 00:00:00.0000000 +00:00"
    live = {"disabled": 0, "STAMP": stamp}
    tables = {
        "promos": [{"promo_id": 1, "client_id": 9, "budget_year": 2024, "start_ts": T(2024, 1, 1), "end_ts": T(2024, 1, 31), "brand": "A",
                    "size_min": 1, "size_max": 2, "uplift_pct": 50.0, "name": "n", **live}],
        "promo_products": [{"promo_id": 1, "product_id": i, "disabled": 0, "STAMP": T(2024, 1, 1)} for i in (2, 99)],
        "materials": [{"product_id": i, "brand": "a " if i % 2 else "A", "size": size, "disabled": 0}
                      for i, size in [(5, 2), (60, 3), *((i, 1) for i in range(1, 51))]],
        "baseline_in": [{"file_name": "f", "product_id": i, "client_id": 9, "week_start": week, "qty": 4.0, "loaded_ts": week}
                        for i, week in ((3, day), (4, T(2024, 6, 3)), (60, day))],
        "conditions": [{"cond_id": 1, "kind": "PRICE", "product_id": 3, "valid_from": T(2023, 1, 1), "value": 2.0, "loaded_ts": T(2023, 1, 1)}],
        "incidents": [{"incident_id": 1, "client_id": 9, "kind": "k", "created_ts": T(2024, 6, 1)}],
        "ship_to_nodes": [{"node_id": 9, "is_client": 1, "disabled": 0}, {"node_id": 7, "parent_id": 9, "is_client": 0, "disabled": 0}],
        "deliveries": [{"delivery_id": 1, "line_no": 1, "shipto_id": 7, "product_id": 6, "ship_ts": day, "qty": 8.0, "STAMP": stamp}],
        "supports": [],
    }
    for name, rows in tables.items():
        schema = read_table(spark, f"{data_root}/sf0.001", name).schema
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{workdir}/tables/{name}.parquet")
    return f"{workdir}/tables"
