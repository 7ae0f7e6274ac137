"""What changed: promotion versions over time, restated weeks, and volumes rolled up the customer hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.offsets import stamp_to_utc
from tradelake.operators.hierarchy import ancestor_paths
from tradelake.plans.current import (
    CURRENT_DELIVERIES_SQL,
    DELIVERY_KEY,
    active_pairs,
    current_baseline,
    current_deliveries,
    stamp_sql,
)
from tradelake.plans.promo import ACTIVE_PAIRS_SUBQUERY, week_number

# ---------------------------------------------------------------- promotions


def promo_change_history(promos: DataFrame) -> DataFrame:
    """Every version of each live promotion, when it was valid and which columns it changed.

    Of different rows with one stamp the greatest counts; a version that
    changes nothing is left out.
    """
    live = promos.where(F.col("scenario_id").isNull()).drop("scenario_id")
    values = [c for c in live.columns if c not in ("promo_id", "STAMP")]
    versions = live.groupBy("promo_id", stamp_to_utc("STAMP").alias("valid_from")).agg(F.max(F.struct(*values)).alias("v"))
    by_time = Window.partitionBy("promo_id").orderBy("valid_from")
    compared = versions.withColumns({"before": F.lag("v").over(by_time), "version": F.row_number().over(by_time)})
    names = F.array_compact(F.array(*(F.when(~F.col(f"v.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in values)))
    changed = compared.withColumn("changed", F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(names))
    kept = changed.where((F.col("version") == 1) | (F.size("changed") > 0))
    return kept.select("promo_id", F.row_number().over(by_time).alias("version"), "valid_from",
                       F.lead("valid_from").over(by_time).alias("valid_to"), "changed", "v.*")


_PROMO_VALUES = ["client_id", "budget_year", "start_ts", "end_ts", "brand", "size_min", "size_max", "uplift_pct", "disabled",
                 "name", "created_at"]
PROMO_CHANGE_HISTORY_SQL = f"""
WITH p AS (SELECT promo_id, {stamp_sql('STAMP')} AS valid_from, {', '.join(_PROMO_VALUES)} FROM promos WHERE scenario_id IS NULL),
one AS (SELECT DISTINCT ON (promo_id, valid_from) * FROM p
        ORDER BY promo_id, valid_from, {', '.join(f'{c} DESC NULLS LAST' for c in _PROMO_VALUES)}),
c AS (SELECT *, row_number() OVER w AS n,
             list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _PROMO_VALUES)}],
                         lambda x: x IS NOT NULL) AS names
      FROM one WINDOW w AS (PARTITION BY promo_id ORDER BY valid_from))
SELECT promo_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       CASE WHEN n = 1 THEN CAST([] AS VARCHAR[]) ELSE names END AS changed, {', '.join(_PROMO_VALUES)}
FROM c WHERE n = 1 OR len(names) > 0 WINDOW w AS (PARTITION BY promo_id ORDER BY valid_from)
"""

def promo_overlaps(promos: DataFrame, promo_products: DataFrame, baseline_in: DataFrame) -> DataFrame:
    """Active promotions of one client with products and days in common, and the baseline planned in both.

    A period runs from its first to its last day; one without an end has no days.
    Of two that overlap, the later one starts within the earlier one: each
    period is met in all its weeks by those that start in them, so every pair is
    found once and promotions years apart never meet.
    """
    pairs = active_pairs(promos, promo_products).select(
        "client_id", "product_id", "promo_id", F.to_date("start_ts").alias("start"), F.to_date("end_ts").alias("end"))
    one = pairs.where("start <= end")
    last = promos.agg(F.to_date(F.max("start_ts"))).first()[0]
    weeks = F.sequence(week_number(F.col("start")), week_number(F.greatest("start", F.least("end", F.lit(last)))))
    earlier = one.withColumn("week", F.explode(weeks))
    later = one.toDF("client_id", "product_id", "other_promo_id", "other_start", "other_end").withColumn(
        "week", week_number(F.col("other_start")))
    shared = earlier.join(later, ["client_id", "product_id", "week"]).where(
        "other_start <= end and (start < other_start or start = other_start and promo_id < other_promo_id)").select(
        F.least("promo_id", "other_promo_id").alias("promo_id"), F.greatest("promo_id", "other_promo_id").alias("other_promo_id"),
        "client_id", F.col("other_start").alias("first_day"), F.least("end", "other_end").alias("last_day"), "product_id")
    weeks = current_baseline(baseline_in).where(F.col("qty").isNotNull()).select(
        F.col("client_id").alias("c"), F.col("product_id").alias("p"), F.to_date("week_start").alias("week"), "qty")
    planned = shared.join(weeks, F.expr("client_id = c and product_id = p and week between first_day and last_day"), "left")
    products = planned.groupBy(*shared.columns).agg(F.sum("qty").alias("qty"))
    return products.groupBy(*shared.columns[:-1]).agg(
        (F.date_diff("last_day", "first_day") + 1).alias("overlap_days"), F.count(F.lit(1)).alias("shared_products"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("shared_baseline_qty"))


PROMO_OVERLAPS_SQL = f"""
WITH a AS (SELECT promo_id, product_id, client_id, CAST(start_ts AS DATE) AS s, CAST(end_ts AS DATE) AS e
           FROM ({ACTIVE_PAIRS_SUBQUERY}) WHERE CAST(start_ts AS DATE) <= CAST(end_ts AS DATE)),
base AS ({{base}}),
o AS (SELECT a.promo_id, b.promo_id AS other_promo_id, a.client_id, greatest(a.s, b.s) AS first_day, least(a.e, b.e) AS last_day,
             a.product_id FROM a JOIN a b USING (client_id, product_id) WHERE a.promo_id < b.promo_id AND a.s <= b.e AND b.s <= a.e)
SELECT promo_id, other_promo_id, client_id, first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS overlap_days,
       count(*) AS shared_products,
       coalesce(sum((SELECT sum(qty) FROM base WHERE base.client_id = o.client_id AND base.product_id = o.product_id
                     AND CAST(week_start AS DATE) BETWEEN first_day AND last_day)), 0) AS shared_baseline_qty
FROM o GROUP BY ALL
"""

# ---------------------------------------------------------------- volumes


def volume_restatement(deliveries: DataFrame, before: str, after: str) -> DataFrame:
    """Past product weeks whose shipped volume must be rebuilt.

    Lines first known between the two build times are late, lines with a newer
    version corrected. Weeks count once they had ended by ``before``.
    """
    stamp, old, new = stamp_to_utc("STAMP"), F.lit(before).cast("timestamp_ntz"), F.lit(after).cast("timestamp_ntz")
    place = F.struct("product_id", F.trunc("ship_ts", "week").alias("week_start"))
    rows = deliveries.select(*DELIVERY_KEY, F.struct(stamp.alias("stamp"), "qty", place.alias("place")).alias("v"))
    known = rows.groupBy(*DELIVERY_KEY).agg(F.max(F.when(F.col("v.stamp") <= old, F.col("v"))).alias("a"),
                                            F.max(F.when(F.col("v.stamp") <= new, F.col("v"))).alias("b"))
    places = F.array_distinct(F.array_compact(F.array("a.place", "b.place")))
    counted = known.select("a", "b", F.explode(places).alias("place"))

    def qty(side: str):
        return F.coalesce(F.sum(F.when(F.col(f"{side}.place") == F.col("place"), F.col(f"{side}.qty"))), F.lit(0.0))

    weeks = counted.where(F.date_add("place.week_start", 7).cast("timestamp_ntz") <= old).groupBy("place").agg(
        F.count_if(F.col("a").isNull()).alias("late_lines"),
        F.count_if(F.col("a.stamp") < F.col("b.stamp")).alias("corrected_lines"),
        qty("a").alias("qty_before"), qty("b").alias("qty_after"))
    return weeks.where("late_lines + corrected_lines > 0").select("place.*", *weeks.columns[1:])


VOLUME_RESTATEMENT_SQL = f"""
WITH d AS (SELECT DISTINCT delivery_id, line_no, product_id, CAST(date_trunc('week', ship_ts) AS DATE) AS week_start, qty,
                  {stamp_sql('STAMP')} AS s FROM deliveries),
a AS (SELECT * FROM d WHERE s <= TIMESTAMP '{{a}}' QUALIFY row_number() OVER (PARTITION BY delivery_id, line_no ORDER BY s DESC) = 1),
b AS (SELECT * FROM d WHERE s <= TIMESTAMP '{{b}}' QUALIFY row_number() OVER (PARTITION BY delivery_id, line_no ORDER BY s DESC) = 1),
changed AS (SELECT b.delivery_id, b.line_no, a.s IS NULL AS late FROM b LEFT JOIN a USING (delivery_id, line_no)
            WHERE a.s IS NULL OR a.s < b.s),
lines AS (SELECT delivery_id, line_no, product_id, week_start FROM a UNION SELECT delivery_id, line_no, product_id, week_start FROM b),
k AS (SELECT product_id, week_start, count(*) FILTER (WHERE late) AS late_lines, count(*) FILTER (WHERE NOT late) AS corrected_lines
      FROM lines JOIN changed USING (delivery_id, line_no) GROUP BY ALL)
SELECT k.*, coalesce((SELECT sum(qty) FROM a WHERE a.product_id = k.product_id AND a.week_start = k.week_start), 0) AS qty_before,
       coalesce((SELECT sum(qty) FROM b WHERE b.product_id = k.product_id AND b.week_start = k.week_start), 0) AS qty_after
FROM k WHERE week_start + INTERVAL 7 DAY <= TIMESTAMP '{{a}}'
"""

# ---------------------------------------------------------------- hierarchy


def shipto_hierarchy_paths(ship_to_nodes: DataFrame) -> DataFrame:
    """Every delivery point with its ancestors, the parent first, and how the walk up ended."""
    shiptos = ship_to_nodes.where(F.col("node_type") == "SHIPTO").select("node_id").distinct()
    top = F.coalesce(F.try_element_at("ancestors", F.lit(-1)), "node_id")
    return ancestor_paths(ship_to_nodes, "node_id", "parent_id").join(shiptos, "node_id", "left_semi").select(
        "node_id", "ancestors", F.size("ancestors").alias("depth"), F.when(F.col("path_end") == "ROOT", top).alias("root_id"),
        "path_end")


def hierarchy_volume_rollup(deliveries: DataFrame, ship_to_nodes: DataFrame) -> DataFrame:
    """Yearly volume and value of every node with all delivery points below it.

    Lines are summed for each delivery point and year before they are repeated for its ancestors.
    """
    own = current_deliveries(deliveries).groupBy("shipto_id", F.year("ship_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("qty").alias("qty"), F.sum("value").alias("value"))
    paths = ancestor_paths(ship_to_nodes, "node_id", "parent_id").select(F.col("node_id").alias("shipto_id"), "ancestors")
    above = F.coalesce("ancestors", F.array().cast("array<bigint>"))
    nodes = own.join(paths, "shipto_id", "left").withColumn("node_id", F.explode(F.concat(F.array("shipto_id"), above)))
    return nodes.groupBy("node_id", "year").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("node_id") == F.col("shipto_id"), F.col("qty"))), F.lit(0.0)).alias("own_qty"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_qty"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,10)").alias("total_value"))


_PATHS_SQL = """
WITH RECURSIVE walk(node_id, ancestors, ahead) AS (
  SELECT DISTINCT node_id, CAST([] AS BIGINT[]), parent_id FROM ship_to_nodes
  UNION ALL
  SELECT w.node_id, list_append(w.ancestors, w.ahead), n.parent_id FROM walk w JOIN ship_to_nodes n ON n.node_id = w.ahead
  WHERE w.ahead <> w.node_id AND NOT list_contains(w.ancestors, w.ahead)),
paths AS (SELECT DISTINCT ON (node_id) * FROM walk ORDER BY node_id, len(ancestors) DESC)
"""

SHIPTO_HIERARCHY_PATHS_SQL = _PATHS_SQL + """
, e AS (SELECT *, CASE WHEN ahead IS NULL THEN 'ROOT' WHEN ahead IN (SELECT node_id FROM ship_to_nodes) THEN 'LOOP'
                       ELSE 'MISSING' END AS path_end FROM paths)
SELECT node_id, ancestors, CAST(len(ancestors) AS INTEGER) AS depth,
       CASE WHEN path_end = 'ROOT' THEN coalesce(ancestors[-1], node_id) END AS root_id, path_end
FROM e WHERE node_id IN (SELECT node_id FROM ship_to_nodes WHERE node_type = 'SHIPTO')
"""

HIERARCHY_VOLUME_ROLLUP_SQL = _PATHS_SQL + f"""
, d AS ({CURRENT_DELIVERIES_SQL}),
x AS (SELECT d.*, unnest(list_prepend(d.shipto_id, coalesce(p.ancestors, []))) AS node_id
      FROM d LEFT JOIN paths p ON p.node_id = d.shipto_id)
SELECT node_id, CAST(year(ship_ts) AS INTEGER) AS year, count(*) AS lines,
       coalesce(sum(qty) FILTER (WHERE node_id = shipto_id), 0) AS own_qty, sum(qty) AS total_qty,
       coalesce(sum(value), 0) AS total_value
FROM x GROUP BY ALL
"""
