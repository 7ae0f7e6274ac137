"""What-if scenarios merged into the live promotion data.

A scenario's rows reuse live promotion ids or add new ones. To upload a
budget year's scenarios, their promotions, products and supports are
selected and every key is shifted clear of the live keys; the affected
clients' live promotions for that year are then soft-deleted and the
shifted rows appended, all tables published together.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.offsets import stamp_to_utc
from tradelake.operators.latest import latest_per_key
from tradelake.plans.current import current_promo_products, current_promos, stamp_sql
from tradelake.plans.product_tree import product_tree
from tradelake.plans.promo import products_by_rule
from tradelake.sources.state import write_results

DEFAULT_SHIFT = 1_000_000


@dataclass
class StagedScenario:
    """A year's scenario data with shifted keys: ``promos`` for review, ``rows`` with all promotion columns."""

    promos: DataFrame
    rows: DataFrame
    promo_products: DataFrame
    supports: DataFrame
    ok: bool
    reason: str | None = None


def merge_scenario(promos: DataFrame, promo_products: DataFrame, supports: DataFrame, year: int,
                   scenarios: list[int], shift: int = DEFAULT_SHIFT) -> StagedScenario:
    """Select a year's scenario promotions with their children and shift their keys.

    Fails (``ok`` false, no rows) when a shifted promotion id equals a live
    id or two selected promotions get the same shifted id, and likewise for
    supports.
    """
    scen = promos.where(F.col("scenario_id").isin(scenarios)).withColumn("_utc", stamp_to_utc("STAMP"))
    latest = latest_per_key(scen, ["scenario_id", "promo_id"], [
        F.col("_utc").desc_nulls_last(), F.col("disabled").desc_nulls_last(), F.col("start_ts").desc_nulls_last()])
    rows = latest.where(F.col("budget_year") == year).withColumn("promo_id", F.col("promo_id") + F.lit(shift)).withColumn(
        "STAMP", F.col("_utc")).drop("_utc", "scenario_id")
    selected = latest.where(F.col("budget_year") == year).select(
        (F.col("promo_id") + F.lit(shift)).alias("promo_id"), F.col("promo_id").alias("source_promo_id"),
        "scenario_id", "client_id", "budget_year", "start_ts", "end_ts", "uplift_pct", "disabled")
    live_ids = promos.where(F.col("scenario_id").isNull()).select("promo_id").distinct()
    clash = selected.join(live_ids, "promo_id", "left_semi").limit(1).count() > 0
    dupes = selected.groupBy("promo_id").count().where(F.col("count") > 1).limit(1).count() > 0
    latest_products = latest_per_key(promo_products.where(F.col("scenario_id").isin(scenarios)),
                                     ["scenario_id", "promo_id", "product_id"], [
        F.col(c).desc_nulls_last() for c in ("STAMP", "disabled", "plan_qty", "correction_qty")])
    products = (latest_products.join(selected.select(F.col("source_promo_id").alias("promo_id"), "scenario_id",
                                                    F.col("promo_id").alias("_shifted")),
                                    ["scenario_id", "promo_id"])
                .withColumn("promo_id", F.col("_shifted")).drop("_shifted"))
    sup = (supports.where(F.col("scenario_id").isin(scenarios) & (F.col("budget_year") == year))
           .withColumn("support_id", F.col("support_id") + F.lit(shift))
           .withColumn("promo_ids", F.transform("promo_ids", lambda x: x + F.lit(shift))))
    live_supports = supports.where(F.col("scenario_id").isNull()).select("support_id")
    support_clash = (sup.join(live_supports, "support_id", "left_semi").limit(1).count() > 0
                     or sup.groupBy("support_id").count().where(F.col("count") > 1).limit(1).count() > 0)
    if clash or dupes or support_clash:
        empty = selected.where(F.lit(False))
        return StagedScenario(empty, rows.where(F.lit(False)), products.where(F.lit(False)), sup.where(F.lit(False)), False,
                              "shifted key collides with a live key or another shifted key")
    return StagedScenario(selected, rows, products, sup, True)


MERGE_SCENARIO_SQL = f"""
WITH s AS (SELECT * EXCLUDE (rn) FROM (SELECT p.*, row_number() OVER (PARTITION BY scenario_id, promo_id
             ORDER BY {stamp_sql('STAMP')} DESC, disabled DESC NULLS LAST, start_ts DESC NULLS LAST) AS rn
           FROM promos p WHERE scenario_id IN ({{scenarios}})) WHERE rn = 1),
sel AS (SELECT promo_id + {{shift}} AS promo_id, promo_id AS source_promo_id, scenario_id, client_id, budget_year,
               start_ts, end_ts, uplift_pct, disabled FROM s WHERE budget_year = {{year}}),
bad AS (SELECT 1 FROM sel WHERE promo_id IN (SELECT promo_id FROM promos WHERE scenario_id IS NULL)
        UNION ALL SELECT 1 FROM sel GROUP BY promo_id HAVING count(*) > 1
        UNION ALL SELECT 1 FROM supports WHERE scenario_id IN ({{scenarios}}) AND budget_year = {{year}}
          AND support_id + {{shift}} IN (SELECT support_id FROM supports WHERE scenario_id IS NULL))
SELECT * FROM sel WHERE NOT EXISTS (SELECT 1 FROM bad)
"""


def _replaced(rows: DataFrame, staged: DataFrame, year: int) -> DataFrame:
    """Whether each row belongs to a client and year whose data the upload replaces, as ``_replaced``."""
    clients = staged.select("client_id").where(F.col("client_id").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    hit = F.coalesce(F.col("_hit") & (F.col("budget_year") == year), F.lit(False))
    return rows.join(clients, "client_id", "left").withColumn("_replaced", hit).drop("_hit")


def uploaded_promos(promos: DataFrame, merged: StagedScenario, year: int) -> DataFrame:
    """All promotions after the upload, with all their columns and their ``origin``."""
    off = F.when(F.col("_replaced"), F.lit(1)).otherwise(F.col("disabled")).cast("int")
    live = _replaced(current_promos(promos), merged.promos, year).withColumn("disabled", off).drop("_replaced")
    return live.withColumn("origin", F.lit("LIVE")).unionByName(merged.rows.withColumn("origin", F.lit("SCENARIO")))


def replace_scenario(promos: DataFrame, merged: StagedScenario, year: int) -> DataFrame:
    """Which promotions are live after the upload: the affected clients' year soft-deleted, the staged rows added."""
    return uploaded_promos(promos, merged, year).select("promo_id", "client_id", "budget_year", "disabled", "origin")


def uploaded_products(promos: DataFrame, promo_products: DataFrame, merged: StagedScenario, year: int) -> DataFrame:
    """All promotion products after the upload.

    Live pairs are disabled only with a promotion that this upload replaces;
    those of promotions disabled earlier, or unknown, keep their own flag.
    """
    gone = _replaced(current_promos(promos), merged.promos, year).where("_replaced").select("promo_id", F.lit(True).alias("_off"))
    columns = ["promo_id", "product_id", "plan_qty", "correction_qty", "disabled"]
    live = current_promo_products(promo_products).join(gone, "promo_id", "left").withColumn(
        "disabled", F.when(F.col("_off"), F.lit(1)).otherwise(F.col("disabled")).cast("int"))
    return live.select(*columns, F.lit("LIVE").alias("origin")).unionByName(
        merged.promo_products.select(*columns, F.lit("SCENARIO").alias("origin")))


def uploaded_supports(supports: DataFrame, merged: StagedScenario, year: int) -> DataFrame:
    """All trade supports after the upload; a replaced client's supports of the year are disabled."""
    columns = ["support_id", "client_id", "budget_year", "support_type", "cost", "promo_ids"]
    live = _replaced(supports.where(F.col("scenario_id").isNull()), merged.promos, year)
    return live.select(*columns, F.col("_replaced").cast("int").alias("disabled"), F.lit("LIVE").alias("origin")).unionByName(
        merged.supports.select(*columns, F.lit(0).alias("disabled"), F.lit("SCENARIO").alias("origin")))


REPLACE_SCENARIO_SQL = f"""
WITH m AS ({MERGE_SCENARIO_SQL}),
live AS ({{current_promos}})
SELECT l.promo_id, l.client_id, l.budget_year,
       CAST(CASE WHEN l.client_id IN (SELECT client_id FROM m WHERE client_id IS NOT NULL) AND l.budget_year = {{year}}
            THEN 1 ELSE l.disabled END AS INTEGER) AS disabled, 'LIVE' AS origin
FROM live l
UNION ALL
SELECT promo_id, client_id, budget_year, CAST(disabled AS INTEGER), 'SCENARIO' FROM m
"""


SCENARIO_PRODUCTS_UPLOAD_SQL = f"""
WITH m AS ({MERGE_SCENARIO_SQL}),
hit AS (SELECT promo_id FROM ({{current_promos}}) WHERE budget_year = {{year}}
          AND client_id IN (SELECT client_id FROM m WHERE client_id IS NOT NULL)),
pp AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY scenario_id, promo_id, product_id ORDER BY "STAMP" DESC,
         disabled DESC NULLS LAST, plan_qty DESC NULLS LAST, correction_qty DESC NULLS LAST) AS rn FROM promo_products p) WHERE rn = 1)
SELECT promo_id, product_id, plan_qty, correction_qty,
       CAST(CASE WHEN promo_id IN (SELECT promo_id FROM hit) THEN 1 ELSE disabled END AS INTEGER) AS disabled, 'LIVE' AS origin
FROM pp WHERE scenario_id IS NULL
UNION ALL
SELECT m.promo_id, pp.product_id, pp.plan_qty, pp.correction_qty, CAST(pp.disabled AS INTEGER), 'SCENARIO'
FROM pp JOIN m ON m.source_promo_id = pp.promo_id AND m.scenario_id = pp.scenario_id
"""

SCENARIO_SUPPORTS_UPLOAD_SQL = f"""
WITH m AS ({MERGE_SCENARIO_SQL})
SELECT support_id, client_id, budget_year, support_type, cost, promo_ids,
       CAST(coalesce(budget_year = {{year}} AND client_id IN (SELECT client_id FROM m WHERE client_id IS NOT NULL), false)
            AS INTEGER) AS disabled, 'LIVE' AS origin
FROM supports WHERE scenario_id IS NULL
UNION ALL
SELECT support_id + {{shift}}, client_id, budget_year, support_type, cost, list_transform(promo_ids, lambda x: x + {{shift}}), 0, 'SCENARIO'
FROM supports WHERE scenario_id IN ({{scenarios}}) AND budget_year = {{year}} AND EXISTS (SELECT 1 FROM m)
"""


def _tables(promos: DataFrame, products: DataFrame, supports: DataFrame) -> dict[str, DataFrame]:
    """Corrections and the links of supports to promotions as tables of their own, beside products and supports."""
    return {
        "promos": promos,
        "promo_products": products.drop("correction_qty"),
        "corrections": products.where(F.col("correction_qty").isNotNull()).select("promo_id", "product_id", "correction_qty", "disabled"),
        "supports": supports.drop("promo_ids"),
        "support_promos": supports.select("support_id", F.explode("promo_ids").alias("promo_id")).where("promo_id IS NOT NULL").distinct(),
    }


def stage_scenario(spark: SparkSession, folder: str, merged: StagedScenario, materials: DataFrame) -> StagedScenario:
    """Write the merged scenarios as staging tables and read them back; a failed merge stages nothing.

    The staged promotions' products also stand as nodes of the product tree.
    """
    if not merged.ok:
        return merged
    tables = _tables(merged.rows, merged.promo_products, merged.supports) | {
        "merged_promos": merged.promos, "supports": merged.supports}
    active = merged.rows.where((F.col("disabled") == 0) & F.col("client_id").isNotNull())
    pairs = merged.promo_products.where(F.col("disabled") == 0).select("promo_id", "product_id").join(active, "promo_id", "left_semi")
    pairs = pairs.unionAll(products_by_rule(active, materials)).distinct()
    write_results(folder, {"product_tree": product_tree(pairs, materials)})
    write_results(folder, tables)
    staged = {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in tables.items()}
    # Products without a correction have no row in the table of corrections.
    corrections = staged["corrections"].select("promo_id", "product_id", "correction_qty")
    products = staged["promo_products"].join(corrections, ["promo_id", "product_id"], "left").select(*merged.promo_products.columns)
    return replace(merged, promos=staged["merged_promos"], rows=staged["promos"], promo_products=products, supports=staged["supports"])


def publish_scenario(spark: SparkSession, folder: str, promos: DataFrame, promo_products: DataFrame,
                     supports: DataFrame, merged: StagedScenario, year: int) -> None:
    """Write the live tables as the upload leaves them into the upload's folder; a failed merge publishes nothing.

    Promotions keep all their columns. Readers name the folder once the upload
    is complete, so they see all of its tables or none.
    """
    if merged.ok:
        write_results(folder, _tables(uploaded_promos(promos, merged, year), uploaded_products(promos, promo_products, merged, year),
                                      uploaded_supports(supports, merged, year)))
