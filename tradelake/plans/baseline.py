"""Baseline volumes: incoming files, change sets, merges and derived volumes.

Baseline rows arrive in files (``baseline_in``); later files revise the
weeks of earlier ones. The baseline is one row per (product, client,
week_start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.latest import latest_per_key
from tradelake.plans.current import BASELINE_KEY, baseline_order, current_baseline

BASELINE_COLUMNS = ["product_id", "client_id", "week_start", "qty", "need_processing", "file_name", "loaded_ts"]


# ------------------------------------------------------------- pending


def pending_count(baseline_in: DataFrame) -> DataFrame:
    """Baseline keys still flagged for processing, and whether derivation runs."""
    n = F.count_if(F.col("need_processing") == 1)
    return current_baseline(baseline_in).agg(n.alias("pending")).select(
        F.col("pending").cast("long").alias("pending"), (F.col("pending") > 0).alias("needed"))


PENDING_COUNT_SQL = """
SELECT count(*) FILTER (WHERE need_processing = 1) AS pending, count(*) FILTER (WHERE need_processing = 1) > 0 AS needed
FROM ({base})
"""


# ------------------------------------------------------------- derive


def coefficient_table(spark: SparkSession, coefficients: dict[str, tuple[float, float]]) -> DataFrame:
    """Per-category sell-in and sell-out coefficients as a small table."""
    rows = [(k, float(v[0]), float(v[1])) for k, v in sorted(coefficients.items())]
    return spark.createDataFrame(rows, "category string, k_in double, k_out double")


def cleared(rows: DataFrame) -> DataFrame:
    """Baseline rows that need no further processing."""
    return rows.withColumn("need_processing", F.lit(0))


def derive_baselines(baseline: DataFrame, materials: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Sell-in and sell-out volumes of the flagged baseline rows; flags cleared.

    A category missing from the coefficients, a null category or a product
    missing from the materials uses coefficient 1.
    """
    flagged = baseline.where(F.col("need_processing") == 1)
    cat = materials.select("product_id", "category").dropDuplicates(["product_id"])
    j = (flagged.join(cat, "product_id", "left")
         .join(coefficients, "category", "left"))
    sell_in = F.col("qty") * F.coalesce("k_in", F.lit(1.0))
    return j.select("product_id", "client_id", "week_start", "qty", sell_in.alias("sell_in_qty"),
                    (sell_in * F.coalesce("k_out", F.lit(1.0))).alias("sell_out_qty"),
                    F.lit(0).cast("int").alias("need_processing"))


def derive_baselines_sql(coefficients: dict[str, tuple[float, float]]) -> str:
    """DuckDB statement of ``derive_baselines`` for the given coefficients (for tests)."""
    values = ", ".join(f"('{k}', {v[0]!r}, {v[1]!r})" for k, v in sorted(coefficients.items()))
    return f"""
WITH b AS ({{base}}), k(category, k_in, k_out) AS (VALUES {values}),
m AS (SELECT DISTINCT ON (product_id) product_id, category FROM materials)
SELECT b.product_id, b.client_id, b.week_start, b.qty, b.qty * coalesce(k.k_in, 1.0) AS sell_in_qty,
       b.qty * coalesce(k.k_in, 1.0) * coalesce(k.k_out, 1.0) AS sell_out_qty, 0 AS need_processing
FROM b LEFT JOIN m USING (product_id) LEFT JOIN k USING (category)
WHERE b.need_processing = 1
"""


# ------------------------------------------------------------- split


def latest_file(baseline_in: DataFrame) -> str | None:
    """The most recent file: the one whose first row was loaded last."""
    row = (baseline_in.groupBy("file_name").agg(F.min("loaded_ts").alias("_first"))
           .orderBy(F.col("_first").desc(), F.col("file_name").desc()).first())
    return None if row is None else row["file_name"]


def split_baseline(baseline_in: DataFrame, file_name: str) -> DataFrame:
    """Tag the rows of one file NEW, CHANGED or UNCHANGED against earlier files.

    The current baseline is built from the rows of other files loaded
    before the file's first row.
    """
    own = baseline_in.where(F.col("file_name") == file_name)
    incoming = latest_per_key(own, BASELINE_KEY, [F.col("loaded_ts").desc_nulls_last(), F.col("qty").desc_nulls_last()])
    first = own.agg(F.min("loaded_ts").cast("string").alias("_first")).first()["_first"]
    cut = F.lit(first).cast("timestamp_ntz")
    earlier = baseline_in.where((F.col("file_name") != file_name) & (F.col("loaded_ts") < cut))
    current = latest_per_key(earlier, BASELINE_KEY, [F.col("loaded_ts").desc_nulls_last(),
                                                      F.col("file_name").desc_nulls_last(),
                                                      F.col("qty").desc_nulls_last()])
    j = incoming.select(*BASELINE_KEY, "qty").join(
        current.select(*BASELINE_KEY, F.col("qty").alias("previous_qty"), F.lit(True).alias("_seen")),
        BASELINE_KEY, "left")
    tag = (F.when(F.col("_seen").isNull(), F.lit("NEW"))
           .when(F.col("qty").eqNullSafe(F.col("previous_qty")), F.lit("UNCHANGED")).otherwise(F.lit("CHANGED")))
    return j.select(*BASELINE_KEY, "qty", "previous_qty", tag.alias("tag"))


SPLIT_BASELINE_SQL = """
WITH f AS (SELECT file_name FROM baseline_in GROUP BY file_name ORDER BY min(loaded_ts) DESC, file_name DESC LIMIT 1),
own AS (SELECT b.* FROM baseline_in b JOIN f USING (file_name)),
inc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, client_id, week_start
          ORDER BY loaded_ts DESC, qty DESC NULLS LAST) AS rn FROM own) WHERE rn = 1),
cur AS (SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY product_id, client_id, week_start
          ORDER BY loaded_ts DESC, file_name DESC, qty DESC NULLS LAST) AS rn
        FROM baseline_in b WHERE b.file_name <> (SELECT file_name FROM f)
          AND b.loaded_ts < (SELECT min(loaded_ts) FROM own)) WHERE rn = 1)
SELECT i.product_id, i.client_id, i.week_start, i.qty, c.qty AS previous_qty,
       CASE WHEN c.product_id IS NULL THEN 'NEW' WHEN i.qty IS NOT DISTINCT FROM c.qty THEN 'UNCHANGED' ELSE 'CHANGED' END AS tag
FROM inc i LEFT JOIN cur c USING (product_id, client_id, week_start)
"""


# ------------------------------------------------------------- upsert


def upsert(target: DataFrame, changes: DataFrame, keys: list[str], mode: str = "both") -> DataFrame:
    """Apply a change set (one row per key) to a target (one row per key).

    ``both`` updates changed keys and adds new ones; ``update`` only
    changes keys already in the target; ``insert`` only adds absent keys.
    The change row replaces the whole target row, so a null can overwrite
    a value. Untouched keys keep their row.
    """
    if mode not in ("both", "update", "insert"):
        raise ValueError(f"unknown upsert mode {mode!r}")
    if mode == "update":
        changes = changes.join(target.select(*keys), keys, "left_semi")
    elif mode == "insert":
        changes = changes.join(target.select(*keys), keys, "left_anti")
    tagged = target.withColumn("_src", F.lit(0)).unionByName(changes.withColumn("_src", F.lit(1)))
    return latest_per_key(tagged, keys, [F.col("_src").desc()]).drop("_src")


def upsert_baseline(baseline_in: DataFrame, d1: str, d2: str, mode: str = "both") -> DataFrame:
    """The baseline before ``d1`` with the changes loaded in ``[d1, d2)`` applied."""
    lo, hi = F.lit(d1).cast("timestamp_ntz"), F.lit(d2).cast("timestamp_ntz")
    rows = baseline_in.select(*BASELINE_COLUMNS)
    target = latest_per_key(rows.where(F.col("loaded_ts") < lo), BASELINE_KEY, baseline_order())
    changes = latest_per_key(rows.where((F.col("loaded_ts") >= lo) & (F.col("loaded_ts") < hi)),
                             BASELINE_KEY, baseline_order())
    return upsert(target, changes, BASELINE_KEY, mode)


UPSERT_BASELINE_SQL = """
WITH ranked AS (SELECT product_id, client_id, week_start, qty, need_processing, file_name, loaded_ts FROM baseline_in),
t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id, client_id, week_start
        ORDER BY loaded_ts DESC, file_name DESC, qty DESC NULLS LAST, need_processing DESC) AS rn
      FROM ranked WHERE loaded_ts < TIMESTAMP '{d1}') WHERE rn = 1),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id, client_id, week_start
        ORDER BY loaded_ts DESC, file_name DESC, qty DESC NULLS LAST, need_processing DESC) AS rn
      FROM ranked WHERE loaded_ts >= TIMESTAMP '{d1}' AND loaded_ts < TIMESTAMP '{d2}') WHERE rn = 1)
SELECT * FROM c
UNION ALL
SELECT t.* FROM t ANTI JOIN c USING (product_id, client_id, week_start)
"""


# ------------------------------------------------------------- nightly


def registered_rows(baseline_in: DataFrame, files: DataFrame) -> DataFrame:
    """The baseline rows of the given files, shuffled once by key.

    Windows over a key then sort within shuffle partitions of a bounded size,
    not within the parts of the table, of which each can hold many rows.
    """
    return baseline_in.select(*BASELINE_COLUMNS).join(files, "file_name").repartition(*BASELINE_KEY)


def nightly_baseline(baseline_in: DataFrame, ledger: DataFrame, interface: str = "BASELINE") -> DataFrame:
    """The baseline after applying every pending registered file in order.

    Done files (some success status) form the starting baseline, latest
    loaded row per key. Pending files are then applied in order of their
    first registration, then name; a later file replaces a key whatever
    its load time. Applying them one after the other equals taking, per
    key, the row of the last applied file that has it, so one ordered
    aggregation does it. Unregistered files are ignored.
    """
    files = ledger.where(F.col("interface_name") == interface).select(
        "file_name", "registered_ts", "pending")
    rows = registered_rows(baseline_in, files)
    rank = F.struct(
        F.col("pending").cast("int").alias("p"),
        F.when(F.col("pending"), F.col("registered_ts")).alias("r"),
        F.when(F.col("pending"), F.col("file_name")).alias("f"),
    )
    ranked = rows.withColumn("_rank", rank)
    best = latest_per_key(ranked, BASELINE_KEY, [F.col("_rank").desc(), *baseline_order()])
    return best.select(*BASELINE_COLUMNS)


def nightly_baseline_sql(ledger_sql: str) -> str:
    """DuckDB statement of ``nightly_baseline`` over a ledger query (for tests)."""
    return f"""
WITH l AS ({ledger_sql}),
f AS (SELECT file_name, registered_ts, pending FROM l WHERE interface_name = 'BASELINE'),
r AS (SELECT b.product_id, b.client_id, b.week_start, b.qty, b.need_processing, b.file_name, b.loaded_ts,
             f.pending, f.registered_ts FROM baseline_in b JOIN f USING (file_name))
SELECT product_id, client_id, week_start, qty, need_processing, file_name, loaded_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, client_id, week_start ORDER BY
    CAST(pending AS INTEGER) DESC, CASE WHEN pending THEN registered_ts END DESC NULLS LAST,
    CASE WHEN pending THEN file_name END DESC NULLS LAST,
    loaded_ts DESC, file_name DESC, qty DESC NULLS LAST, need_processing DESC) AS rn FROM r) WHERE rn = 1
"""


def nightly_splits(baseline_in: DataFrame, ledger: DataFrame, interface: str = "BASELINE") -> DataFrame:
    """Each pending file's rows tagged NEW, CHANGED or UNCHANGED as the night applies them.

    A file's row is compared with the key's baseline just before that file:
    the latest row of the done files, or of the pending files applied
    earlier. Per key the steps are few (one per file holding the key), so
    a window over the key orders them: first the done files' rows, the latest
    last, then the pending files as they are applied.
    """
    from pyspark.sql import Window

    files = ledger.where(F.col("interface_name") == interface).select("file_name", "registered_ts", "pending")
    per_file = latest_per_key(registered_rows(baseline_in, files), [*BASELINE_KEY, "file_name"], baseline_order())
    steps = per_file.withColumn(
        "_step", F.struct(F.col("pending").cast("int").alias("p"),
                          F.when(F.col("pending"), F.col("registered_ts")).alias("r"),
                          F.when(F.col("pending"), F.col("file_name")).alias("f")))
    w = Window.partitionBy(*BASELINE_KEY).orderBy("_step", "loaded_ts", "file_name", "qty", "need_processing")
    steps = steps.withColumn("previous_qty", F.lag("qty").over(w)).withColumn(
        "_seen", F.lag(F.lit(1)).over(w).isNotNull())
    tag = (F.when(~F.col("_seen"), F.lit("NEW"))
           .when(F.col("qty").eqNullSafe(F.col("previous_qty")), F.lit("UNCHANGED")).otherwise(F.lit("CHANGED")))
    return steps.where(F.col("pending")).select("file_name", *BASELINE_KEY, "qty",
                                                F.when(F.col("_seen"), F.col("previous_qty")).alias("previous_qty"),
                                                tag.alias("tag"))


def nightly_splits_sql(ledger_sql: str) -> str:
    """DuckDB statement of ``nightly_splits`` over a ledger query (for tests)."""
    return f"""
WITH l AS ({ledger_sql}),
f AS (SELECT file_name, registered_ts, pending FROM l WHERE interface_name = 'BASELINE'),
r AS (SELECT b.product_id, b.client_id, b.week_start, b.qty, b.need_processing, b.file_name, b.loaded_ts,
             f.pending, f.registered_ts FROM baseline_in b JOIN f USING (file_name)),
pf AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id, client_id, week_start, file_name
         ORDER BY loaded_ts DESC, file_name DESC, qty DESC NULLS LAST, need_processing DESC) AS rn FROM r) WHERE rn = 1),
st AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id, client_id, week_start
         ORDER BY loaded_ts DESC, file_name DESC, qty DESC NULLS LAST, need_processing DESC) AS rn
       FROM pf WHERE NOT pending) WHERE rn = 1),
steps AS (SELECT * FROM st UNION ALL SELECT * FROM pf WHERE pending),
seq AS (SELECT *, lag(qty) OVER w AS prev, lag(1) OVER w IS NOT NULL AS seen FROM steps
        WINDOW w AS (PARTITION BY product_id, client_id, week_start
                     ORDER BY CAST(pending AS INTEGER), CASE WHEN pending THEN registered_ts END NULLS FIRST,
                              CASE WHEN pending THEN file_name END NULLS FIRST))
SELECT file_name, product_id, client_id, week_start, qty, CASE WHEN seen THEN prev END AS previous_qty,
       CASE WHEN NOT seen THEN 'NEW' WHEN qty IS NOT DISTINCT FROM prev THEN 'UNCHANGED' ELSE 'CHANGED' END AS tag
FROM seq WHERE pending
"""
