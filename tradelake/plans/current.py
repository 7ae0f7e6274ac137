"""Current state of the change-recorded source tables.

Deliveries, promotions, promotion products and baseline rows arrive as
change records. These plans reduce them to one row per key; every mart
and calculation starts from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.offsets import stamp_to_utc
from tradelake.operators.hierarchy import nearest_flagged_ancestor
from tradelake.operators.joins import broadcast_ids
from tradelake.operators.latest import latest_per_key

DELIVERY_KEY = ["delivery_id", "line_no"]
BASELINE_KEY = ["product_id", "client_id", "week_start"]


def stamp_sql(col: str) -> str:
    """DuckDB text for the UTC value of an offset stamp column (for test SQL)."""
    return (
        f"(CAST(substr({col}, 1, 26) AS TIMESTAMP) - "
        f"(CASE WHEN substr({col}, 29, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({col}, 30, 2) AS INTEGER) * INTERVAL 1 HOUR + CAST(substr({col}, 33, 2) AS INTEGER) * INTERVAL 1 MINUTE))"
    )


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivery line: the version with the greatest UTC stamp.

    Rows equal in key and stamp are copies, so repeats collapse. A late
    correction still wins when its stamp is greatest. STAMP is returned as a
    UTC timestamp.
    """
    with_utc = deliveries.withColumn("STAMP", stamp_to_utc("STAMP"))
    return latest_per_key(with_utc, DELIVERY_KEY, [F.col("STAMP").desc_nulls_last(),
                                                   F.col("qty").desc_nulls_last()])


CURRENT_DELIVERIES_SQL = f"""
SELECT delivery_id, line_no, order_id, order_line_no, shipto_id, product_id, ship_ts, qty, value, STAMP
FROM (
  SELECT d.* REPLACE ({stamp_sql('STAMP')} AS STAMP),
         row_number() OVER (PARTITION BY delivery_id, line_no ORDER BY {stamp_sql('STAMP')} DESC NULLS LAST) AS rn
  FROM deliveries d)
WHERE rn = 1
"""


def current_promos(promos: DataFrame) -> DataFrame:
    """One row per live promotion: the version with the greatest UTC stamp."""
    live = promos.where(F.col("scenario_id").isNull()).drop("scenario_id")
    with_utc = live.withColumn("STAMP", stamp_to_utc("STAMP"))
    return latest_per_key(with_utc, ["promo_id"], [
        F.col("STAMP").desc_nulls_last(), F.col("disabled").desc_nulls_last(),
        F.col("client_id").desc_nulls_last(), F.col("start_ts").desc_nulls_last(),
        F.col("end_ts").desc_nulls_last(), F.col("uplift_pct").desc_nulls_last(),
        F.col("name").desc_nulls_last(),
    ])


def active_promos(promos: DataFrame) -> DataFrame:
    """Current live promotions that are enabled and belong to a client."""
    return current_promos(promos).where((F.col("disabled") == 0) & F.col("client_id").isNotNull())


def current_promo_products(promo_products: DataFrame) -> DataFrame:
    """One row per live (promotion, product): the row with the greatest stamp.

    Different rows sharing that stamp resolve by disabled, plan_qty and
    correction_qty, greatest first, nulls lowest.
    """
    live = promo_products.where(F.col("scenario_id").isNull()).drop("scenario_id")
    return latest_per_key(live, ["promo_id", "product_id"], [
        F.col("STAMP").desc_nulls_last(), F.col("disabled").desc_nulls_last(),
        F.col("plan_qty").desc_nulls_last(), F.col("correction_qty").desc_nulls_last(),
    ])


def active_pairs(promos: DataFrame, promo_products: DataFrame) -> DataFrame:
    """Enabled current pairs of active promotions, with the promotion's terms.

    Columns: promo_id, product_id, plan_qty, client_id, start_ts, end_ts,
    uplift_pct.
    """
    pairs = current_promo_products(promo_products).where(F.col("disabled") == 0)
    promo = active_promos(promos).select("promo_id", "client_id", "start_ts", "end_ts", "uplift_pct")
    return pairs.select("promo_id", "product_id", "plan_qty").join(promo, "promo_id")


def baseline_order() -> list:
    """Latest baseline row first: loaded_ts, then file_name, qty, need_processing."""
    return [F.col("loaded_ts").desc_nulls_last(), F.col("file_name").desc_nulls_last(),
            F.col("qty").desc_nulls_last(), F.col("need_processing").desc_nulls_last()]


def current_baseline(baseline_in: DataFrame) -> DataFrame:
    """One row per (product, client, week): the latest loaded baseline row."""
    return latest_per_key(baseline_in, BASELINE_KEY, baseline_order())


def shipto_clients(ship_to_nodes: DataFrame) -> DataFrame:
    """Every node with its nearest client ancestor: node_id, client_id, depth."""
    walked = nearest_flagged_ancestor(ship_to_nodes, "node_id", "parent_id", "is_client = 1")
    return walked.withColumnRenamed("ancestor_id", "client_id")


def deliveries_with_client(deliveries: DataFrame, ship_to_nodes: DataFrame) -> DataFrame:
    """Current delivery lines with the client of their ship-to (null if unmapped)."""
    mapping = shipto_clients(ship_to_nodes).select(F.col("node_id").alias("shipto_id"), "client_id")
    return current_deliveries(deliveries).join(broadcast_ids(mapping), "shipto_id", "left")
