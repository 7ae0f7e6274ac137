"""Generic operators: latest per key, hierarchy walk, intervals, multisets, numbering."""

import datetime as dt

from pyspark.sql import functions as F

from tradelake.operators.hierarchy import ancestor_paths, nearest_flagged_ancestor
from tradelake.operators.intervals import in_interval, validity_intervals
from tradelake.operators.latest import latest_per_key
from tradelake.operators.multiset import checksum, same_multiset
from tradelake.operators.sequence import with_sequence


def _walk_brute(nodes):
    parent = {n: p for n, p, _ in nodes}
    flag = {n: f for n, _, f in nodes}
    out = {}
    for start in parent:
        seen, cur, depth = set(), start, 0
        found = None
        while cur is not None and cur in parent and cur not in seen:
            if flag[cur]:
                found = (cur, depth)
                break
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        out[start] = found
    return out


def test_hierarchy_walk_matches_brute_force(spark):
    # A chain of 40, a cycle, a self loop, a missing parent, a client under a client.
    nodes = [(i, i + 1 if i < 40 else None, i == 40) for i in range(1, 41)]
    nodes += [(100, 101, False), (101, 102, False), (102, 100, False), (103, 100, False)]
    nodes += [(200, 200, False), (300, 999, False), (400, 401, True), (401, 402, True), (402, None, False)]
    nodes += [(500, 40, False), (501, None, True)]
    df = spark.createDataFrame(nodes, "node_id long, parent_id long, flag boolean")
    got = {r["node_id"]: (r["ancestor_id"], r["depth"]) for r in
           nearest_flagged_ancestor(df, "node_id", "parent_id", "flag").collect()}
    want = _walk_brute(nodes)
    for n, w in want.items():
        assert got[n] == (w if w else (None, None)), n


def test_latest_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 10, "a"), (1, 5, "b"), (2, None, "c"), (2, 1, "d"), (3, None, "e")],
                               "k int, v int, p string")
    got = {r["k"]: r["p"] for r in latest_per_key(df, ["k"], [F.col("v").desc_nulls_last(), F.col("p").desc()]).collect()}
    assert got == {1: "a", 2: "d", 3: "e"}


def test_validity_intervals(spark):
    t = dt.datetime
    rows = [(1, None, t(2024, 1, 1), 1, 10.0), (1, None, t(2024, 1, 1), 2, 11.0), (1, None, t(2024, 2, 1), 3, 12.0),
            (1, 7, t(2024, 1, 15), 4, 9.0)]
    df = spark.createDataFrame(rows, "p long, c long, f timestamp_ntz, id long, v double")
    iv = validity_intervals(df, ["p", "c"], "f", [F.col("id").desc()]).orderBy("c", "f").collect()
    assert [(r["c"], r["f"], r["valid_to"], r["v"]) for r in iv] == [
        (None, t(2024, 1, 1), t(2024, 2, 1), 11.0), (None, t(2024, 2, 1), None, 12.0), (7, t(2024, 1, 15), None, 9.0)]
    probe = spark.createDataFrame([(t(2024, 1, 31, 23),), (t(2024, 2, 1),)], "ts timestamp_ntz")
    hits = probe.join(spark.createDataFrame([(t(2024, 1, 1), t(2024, 2, 1))], "a timestamp_ntz, b timestamp_ntz"),
                      in_interval(F.col("ts"), F.col("a"), F.col("b")))
    assert hits.count() == 1


def test_paths_end_at_roots_gaps_and_loops(spark):
    nodes = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10)]
    got = ancestor_paths(spark.createDataFrame(nodes, "id long, up long"), "id", "up").collect()
    assert {r["node_id"]: (r["ancestors"], r["path_end"]) for r in got} == {
        1: ([], "ROOT"), 2: ([1], "ROOT"), 3: ([2, 1], "ROOT"), 4: ([3, 2, 1], "ROOT"), 5: ([], "MISSING"), 6: ([5], "MISSING"),
        7: ([8], "LOOP"), 8: ([7], "LOOP"), 9: ([7, 8], "LOOP"), 10: ([], "LOOP")}


def test_multiset_equality(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "i int, s string")
    b = spark.createDataFrame([(2, None), (1, "x"), (1, "x")], "i int, s string").select("s", "i")
    c = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "i int, s string")
    d = spark.createDataFrame([(1, None), (2, "x"), (1, "x")], "i int, s string")
    assert same_multiset(a, b)
    assert not same_multiset(a, c)
    assert not same_multiset(a, d)
    left, right = (spark.createDataFrame([r], "i int, j int") for r in ((None, 1), (1, None)))
    assert not same_multiset(left, right)
    assert checksum(a) == checksum(b.select("i", "s"))


def test_sequence_is_consecutive_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"), F.lit("x").alias("p"))
    out = with_sequence(df, [F.col("k")], "seq", partitions=7).select("k", "seq").collect()
    assert sorted(r["seq"] for r in out) == list(range(1, 5001))
    assert all(r["seq"] == r["k"] + 1 for r in out)
