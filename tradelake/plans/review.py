"""Reviews that planners read before they act: scenarios against the live plan, baselines against what was shipped,
orders against their requested dates, and master data that planning uses but that is missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.offsets import stamp_to_utc
from tradelake.functions.text import trim_space
from tradelake.operators.joins import broadcast_ids
from tradelake.plans.current import (
    BASELINE_KEY,
    active_pairs,
    active_promos,
    current_baseline,
    current_deliveries,
    current_promos,
    deliveries_with_client,
    stamp_sql,
)
from tradelake.plans.marts import SHIPTO_WALK_SQL, shipto_client_mapping
from tradelake.plans.promo import ACTIVE_PAIRS_SUBQUERY, CURRENT_PROMOS_SUBQUERY, in_period

# ---------------------------------------------------------------- scenarios

PROMO_VALUES = ["client_id", "budget_year", "start_ts", "end_ts", "brand", "size_min", "size_max", "uplift_pct", "disabled",
                "name", "created_at"]


def scenario_comparison(promos: DataFrame, promo_products: DataFrame, supports: DataFrame) -> DataFrame:
    """How each what-if scenario differs from the live plan of the clients and budget years it would replace.

    A plan's promotions are its latest versions that are enabled and have a
    client; their volume is that of their enabled products.
    """
    latest = promos.groupBy("scenario_id", "promo_id").agg(
        F.max(F.struct(stamp_to_utc("STAMP").alias("stamp"), *PROMO_VALUES)).alias("v"))
    pairs = promo_products.groupBy("scenario_id", "promo_id", "product_id").agg(
        F.max(F.struct("STAMP", "disabled", "plan_qty", "correction_qty")).alias("v"))
    volumes = pairs.where("v.disabled = 0").groupBy("scenario_id", "promo_id").agg(F.sum("v.plan_qty").alias("qty"))
    plans = latest.where("v.disabled = 0 and v.client_id is not null").alias("p").join(
        volumes.alias("q"), F.expr("p.promo_id = q.promo_id and p.scenario_id <=> q.scenario_id"), "left").select(
        "p.scenario_id", "p.promo_id", "p.v.client_id", "p.v.budget_year", F.coalesce("qty", F.lit(0.0)).alias("qty"))

    place = ["client_id", "budget_year"]
    live, what_if = plans.where("scenario_id is null").drop("scenario_id"), plans.where("scenario_id is not null")
    known = live.select("promo_id", *place, F.lit(1).alias("known"))
    scenarios = what_if.join(known, ["promo_id", *place], "left").groupBy("scenario_id", *place).agg(
        F.count(F.lit(1)).alias("scenario_promos"), F.count("known").alias("kept"), F.sum("qty").alias("scenario_qty"))
    current = live.groupBy(*place).agg(F.count(F.lit(1)).alias("live_promos"), F.sum("qty").alias("live_qty"))
    costs = supports.groupBy("scenario_id", *place).agg(F.sum("cost").alias("cost"))
    out = scenarios.join(current, place, "left").join(
        costs.where("scenario_id is not null").withColumnRenamed("cost", "scenario_cost"), ["scenario_id", *place], "left").join(
        costs.where("scenario_id is null").select(*place, F.col("cost").alias("live_cost")), place, "left")
    live_promos = F.coalesce("live_promos", F.lit(0))

    def amount(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("decimal(28,2)").alias(name)

    return out.select(
        "scenario_id", *place, "scenario_promos", live_promos.cast("long").alias("live_promos"),
        (F.col("scenario_promos") - F.col("kept")).alias("new_promos"),
        (live_promos - F.col("kept")).cast("long").alias("dropped_promos"),
        "scenario_qty", F.coalesce("live_qty", F.lit(0.0)).alias("live_qty"), amount("scenario_cost"), amount("live_cost"))


SCENARIO_COMPARISON_SQL = f"""
WITH p AS (SELECT DISTINCT ON (scenario_id, promo_id) * FROM promos ORDER BY scenario_id, promo_id,
           {stamp_sql('STAMP')} DESC NULLS LAST, {', '.join(f'{c} DESC NULLS LAST' for c in PROMO_VALUES)}),
pp AS (SELECT DISTINCT ON (scenario_id, promo_id, product_id) * FROM promo_products ORDER BY scenario_id, promo_id, product_id,
       STAMP DESC, disabled DESC NULLS LAST, plan_qty DESC NULLS LAST, correction_qty DESC NULLS LAST),
a AS (SELECT scenario_id, promo_id, client_id, budget_year,
             (SELECT coalesce(sum(plan_qty), 0) FROM pp WHERE pp.promo_id = p.promo_id AND disabled = 0
              AND pp.scenario_id IS NOT DISTINCT FROM p.scenario_id) AS qty
      FROM p WHERE disabled = 0 AND client_id IS NOT NULL),
k AS (SELECT DISTINCT scenario_id, client_id, budget_year FROM a WHERE scenario_id IS NOT NULL),
s AS (SELECT k.*, list(a.promo_id) AS ids, sum(qty) AS qty FROM k JOIN a USING (scenario_id, client_id, budget_year) GROUP BY ALL),
l AS (SELECT client_id, budget_year, list(promo_id) AS ids, sum(qty) AS qty FROM a WHERE scenario_id IS NULL GROUP BY ALL)
SELECT s.scenario_id, client_id, budget_year, len(s.ids) AS scenario_promos, coalesce(len(l.ids), 0) AS live_promos,
       len(list_filter(s.ids, lambda x: NOT coalesce(list_contains(l.ids, x), false))) AS new_promos,
       coalesce(len(list_filter(l.ids, lambda x: NOT list_contains(s.ids, x))), 0) AS dropped_promos,
       s.qty AS scenario_qty, coalesce(l.qty, 0) AS live_qty,
       coalesce((SELECT sum(cost) FROM supports u WHERE u.scenario_id = s.scenario_id AND u.client_id = s.client_id
                 AND u.budget_year = s.budget_year), 0) AS scenario_cost,
       coalesce((SELECT sum(cost) FROM supports u WHERE u.scenario_id IS NULL AND u.client_id = s.client_id
                 AND u.budget_year = s.budget_year), 0) AS live_cost
FROM s LEFT JOIN l USING (client_id, budget_year)
"""

# ---------------------------------------------------------------- baselines


def baseline_accuracy(baseline_in: DataFrame, promos: DataFrame, promo_products: DataFrame, deliveries: DataFrame,
                      ship_to_nodes: DataFrame, before: str) -> DataFrame:
    """How well the baseline foretold what was shipped in past weeks without a promotion, for each client and product.

    A week is the seven days from its start; it counts once they all lie before
    ``before`` and if no active promotion of the client and product covers any of them.
    """
    start = F.to_date("week_start")
    weeks = current_baseline(baseline_in).where(F.col("qty").isNotNull() & (F.date_add(start, 7) <= F.lit(before).cast("date")))
    days = weeks.select(*BASELINE_KEY, "qty", F.explode(F.sequence(start, F.date_add(start, 6))).alias("_day"))
    span = weeks.agg(F.min(start), F.date_add(F.max(start), 6))
    promoted = in_period(active_pairs(promos, promo_products), days, span).select(*BASELINE_KEY).distinct()
    shipped = deliveries_with_client(deliveries, ship_to_nodes).groupBy(
        "client_id", "product_id", F.to_date("ship_ts").alias("_day")).agg(F.sum("qty").alias("_shipped"))
    actual = days.join(promoted, BASELINE_KEY, "left_anti").join(shipped, ["client_id", "product_id", "_day"], "left").groupBy(
        *BASELINE_KEY, "qty").agg(F.coalesce(F.sum("_shipped"), F.lit(0.0)).alias("actual"))
    sums = actual.groupBy("client_id", "product_id").agg(
        F.count(F.lit(1)).alias("weeks"), F.sum("qty").alias("plan_qty"), F.sum("actual").alias("actual_qty"),
        F.sum(F.abs(F.col("actual") - F.col("qty"))).alias("abs_error"))
    return sums.withColumn("error_share", F.when(F.col("actual_qty") > 0, F.col("abs_error") / F.col("actual_qty")))


def _with_clients(tail: str) -> str:
    return SHIPTO_WALK_SQL + ",\n" + tail


BASELINE_ACCURACY_SQL = _with_clients(f"""
base AS ({{base}}), cur AS ({{cur}}), a AS ({ACTIVE_PAIRS_SUBQUERY}),
b AS (SELECT *, CAST(week_start AS DATE) AS d FROM base WHERE qty IS NOT NULL AND CAST(week_start AS DATE) + 7 <= DATE '{{before}}'),
c AS (SELECT b.client_id, b.product_id, b.qty,
             coalesce((SELECT sum(cur.qty) FROM cur JOIN found f ON f.start_id = cur.shipto_id WHERE f.client_id = b.client_id
                       AND cur.product_id = b.product_id AND CAST(cur.ship_ts AS DATE) BETWEEN b.d AND b.d + 6), 0) AS actual
      FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.client_id = b.client_id AND a.product_id = b.product_id
        AND CAST(a.start_ts AS DATE) <= CAST(a.end_ts AS DATE)
        AND CAST(a.start_ts AS DATE) <= b.d + 6 AND CAST(a.end_ts AS DATE) >= b.d))
SELECT client_id, product_id, count(*) AS weeks, sum(qty) AS plan_qty, sum(actual) AS actual_qty,
       sum(abs(actual - qty)) AS abs_error, CASE WHEN sum(actual) > 0 THEN sum(abs(actual - qty)) / sum(actual) END AS error_share
FROM c GROUP BY ALL
""")

# ---------------------------------------------------------------- orders


def order_service_level(order_lines: DataFrame, deliveries: DataFrame, ship_to_nodes: DataFrame) -> DataFrame:
    """How many order lines were shipped in full by the requested date, for each client and month.

    Cancelled lines and those without a requested date do not count. Returns
    lower what was shipped.
    """
    status = F.upper(trim_space(F.coalesce("status", F.lit(""))))
    lines = order_lines.where(F.col("requested_ts").isNotNull() & (status != "CANCELLED")).dropDuplicates(
        ["order_id", "line_no"]).select("order_id", "line_no", "shipto_id", "qty", F.to_date("requested_ts").alias("due"))
    shipped = current_deliveries(deliveries).select(
        "order_id", F.col("order_line_no").alias("line_no"), F.to_date("ship_ts").alias("day"), F.col("qty").alias("part"))
    sums = lines.join(shipped, ["order_id", "line_no"], "left").groupBy(*lines.columns).agg(
        F.sum(F.when(F.col("day") <= F.col("due"), F.col("part"))).alias("in_time"), F.sum("part").alias("ever"))

    def full(part: str) -> Column:
        missing = F.col("qty") - F.coalesce(part, F.lit(0.0))
        return F.count_if((missing <= 0) | (missing < F.abs("qty") / 1e6))

    clients = shipto_client_mapping(ship_to_nodes).select(F.col("node_id").alias("shipto_id"), "client_id")
    return sums.join(broadcast_ids(clients), "shipto_id", "left").groupBy(
        "client_id", F.trunc("due", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("ordered_qty"), full("in_time").alias("full_in_time"),
        full("ever").alias("full_ever"))


ORDER_SERVICE_LEVEL_SQL = _with_clients("""
cur AS ({cur}),
l AS (SELECT DISTINCT ON (order_id, line_no) * FROM order_lines
      WHERE requested_ts IS NOT NULL AND upper(trim(coalesce(status, ''))) <> 'CANCELLED'),
s AS (SELECT l.order_id, l.line_no, l.shipto_id, l.requested_ts, l.qty, coalesce(sum(c.qty), 0) AS ever,
             coalesce(sum(c.qty) FILTER (WHERE CAST(c.ship_ts AS DATE) <= CAST(l.requested_ts AS DATE)), 0) AS in_time
      FROM l LEFT JOIN cur c ON c.order_id = l.order_id AND c.order_line_no = l.line_no GROUP BY ALL)
SELECT f.client_id, CAST(date_trunc('month', requested_ts) AS DATE) AS month, count(*) AS lines, sum(qty) AS ordered_qty,
       count(*) FILTER (WHERE qty <= in_time OR qty - in_time < abs(qty) / 1e6) AS full_in_time,
       count(*) FILTER (WHERE qty <= ever OR qty - ever < abs(qty) / 1e6) AS full_ever
FROM s LEFT JOIN found f ON f.start_id = s.shipto_id GROUP BY ALL
""")

# ---------------------------------------------------------------- master data

PRODUCT, CLIENT, PROMOTION = "product", "client", "promotion"


def master_data_gaps(promos: DataFrame, promo_products: DataFrame, supports: DataFrame, baseline_in: DataFrame,
                     materials: DataFrame, ship_to_nodes: DataFrame) -> DataFrame:
    """The products, clients and promotions that current planning data uses although they are missing or disabled."""
    baseline = current_baseline(baseline_in)
    live = supports.where(F.col("scenario_id").isNull())
    linked = live.select(F.explode(F.array_distinct("promo_ids")).alias("promo_ids"))
    uses = [(PRODUCT, "promo_products", "product_id", active_pairs(promos, promo_products)),
            (PRODUCT, "baseline_in", "product_id", baseline), (CLIENT, "baseline_in", "client_id", baseline),
            (CLIENT, "promos", "client_id", active_promos(promos)), (CLIENT, "supports", "client_id", live),
            (PROMOTION, "supports", "promo_ids", linked)]
    used = reduce(DataFrame.unionByName, [
        rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("ref_id")).agg(F.count(F.lit(1)).alias("n_uses"))
        .select(F.lit(kind).alias("kind"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "ref_id", "n_uses")
        for kind, table, column, rows in uses])
    masters = reduce(DataFrame.unionByName, [
        rows.select(F.lit(kind).alias("kind"), F.col(key).alias("ref_id"), F.coalesce("disabled", F.lit(0)).alias("disabled"))
        for kind, key, rows in [(PRODUCT, "product_id", materials), (CLIENT, "node_id", ship_to_nodes),
                                (PROMOTION, "promo_id", current_promos(promos))]])
    reason = F.when(F.col("disabled").isNull(), "MISSING").when(F.col("disabled") == 1, "DISABLED")
    return used.join(masters, ["kind", "ref_id"], "left").withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "table_name", "column_name", "ref_id", "reason", "n_uses")


MASTER_DATA_GAPS_SQL = f"""
WITH base AS ({{base}}), p AS ({CURRENT_PROMOS_SUBQUERY}), a AS ({ACTIVE_PAIRS_SUBQUERY}),
u AS (SELECT 'promos' AS table_name, 'client_id' AS column_name, client_id AS ref_id FROM p WHERE disabled = 0
      UNION ALL SELECT 'promo_products', 'product_id', product_id FROM a
      UNION ALL SELECT 'baseline_in', 'client_id', client_id FROM base
      UNION ALL SELECT 'baseline_in', 'product_id', product_id FROM base
      UNION ALL SELECT 'supports', 'client_id', client_id FROM supports WHERE scenario_id IS NULL
      UNION ALL SELECT 'supports', 'promo_ids', unnest(list_distinct(promo_ids)) FROM supports WHERE scenario_id IS NULL),
m AS (SELECT 'product_id' AS column_name, product_id AS ref_id, disabled FROM materials
      UNION ALL SELECT 'client_id', node_id, disabled FROM ship_to_nodes UNION ALL SELECT 'promo_ids', promo_id, disabled FROM p)
SELECT table_name, column_name, ref_id, CASE WHEN m.ref_id IS NULL THEN 'MISSING' ELSE 'DISABLED' END AS reason, count(*) AS n_uses
FROM u LEFT JOIN m USING (column_name, ref_id)
WHERE ref_id IS NOT NULL AND (m.ref_id IS NULL OR m.disabled = 1) GROUP BY ALL
"""
