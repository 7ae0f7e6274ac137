"""Planning marts built from the current deliveries, orders, prices and masters.

Each mart is a DataFrame plan; the jobs in ``tradelake.jobs`` write them
and reload the planning tables. The ``*_SQL`` constants state the same
results in DuckDB SQL over the source tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.text import strip_newlines, trim_space
from tradelake.operators.intervals import in_interval, validity_intervals
from tradelake.operators.joins import broadcast_ids
from tradelake.operators.latest import latest_per_key
from tradelake.plans.current import (
    current_baseline,
    current_deliveries,
    deliveries_with_client,
    shipto_clients,
    stamp_sql,
)

# ---------------------------------------------------------------- hierarchy


def shipto_client_mapping(ship_to_nodes: DataFrame) -> DataFrame:
    """Every delivery point with its nearest client ancestor, unmapped ones kept."""
    shiptos = ship_to_nodes.where(F.col("node_type") == "SHIPTO").select("node_id").distinct()
    mapping = shipto_clients(ship_to_nodes)
    return shiptos.join(mapping, "node_id", "left").select(
        "node_id", "client_id", "depth", F.col("client_id").isNotNull().alias("mapped"))


# Walks every ship-to up its parents, stopping at a repeated node.
SHIPTO_WALK_SQL = """
WITH RECURSIVE walk(start_id, cur_id, depth, path) AS (
  SELECT node_id, node_id, 0, [node_id] FROM (SELECT DISTINCT node_id FROM ship_to_nodes WHERE node_type = 'SHIPTO')
  UNION ALL
  SELECT w.start_id, n.parent_id, w.depth + 1, list_append(w.path, n.parent_id)
  FROM walk w JOIN ship_to_nodes n ON n.node_id = w.cur_id
  WHERE coalesce(n.is_client, 0) <> 1 AND n.parent_id IS NOT NULL AND NOT list_contains(w.path, n.parent_id)
),
found AS (
  SELECT w.start_id, arg_min(w.cur_id, w.depth) AS client_id, min(w.depth) AS depth
  FROM walk w JOIN ship_to_nodes n ON n.node_id = w.cur_id AND n.is_client = 1
  GROUP BY w.start_id
)
"""

SHIPTO_CLIENT_MAPPING_SQL = SHIPTO_WALK_SQL + """
SELECT s.node_id, f.client_id, CAST(f.depth AS INTEGER) AS depth, f.client_id IS NOT NULL AS mapped
FROM (SELECT DISTINCT node_id FROM ship_to_nodes WHERE node_type = 'SHIPTO') s
LEFT JOIN found f ON f.start_id = s.node_id
"""

# ------------------------------------------------------------------ masters


def active_rows(df: DataFrame, flag: str = "disabled",
                drop: tuple[str, ...] = ("create_date", "process_date", "deleted_date")) -> DataFrame:
    """Enabled rows (flag exactly 0; null is dropped) without bookkeeping dates."""
    return df.where(F.col(flag) == 0).drop(*drop)


ACTIVE_ROWS_SQL = """
SELECT node_id, parent_id, node_type, is_client, client_prefix, name, country, disabled
FROM ship_to_nodes WHERE disabled = 0
"""


def customers_mart(ship_to_nodes: DataFrame) -> DataFrame:
    """Enabled delivery points with country, parent, mapped client and clean name."""
    mapping = shipto_clients(ship_to_nodes).select("node_id", "client_id")
    rows = ship_to_nodes.where((F.col("node_type") == "SHIPTO") & (F.col("disabled") == 0)).select(
        "node_id", "parent_id", "country", trim_space(strip_newlines("name")).alias("name"))
    rows = latest_per_key(rows, ["node_id"], [F.col("parent_id").desc_nulls_last(),
                                              F.col("country").desc_nulls_last(), F.col("name").desc_nulls_last()])
    return rows.join(broadcast_ids(mapping), "node_id", "left").select(
        "node_id", "parent_id", "country", "client_id", "name")


CUSTOMERS_MART_SQL = SHIPTO_WALK_SQL + r"""
SELECT DISTINCT s.node_id, s.parent_id, s.country, f.client_id,
       regexp_replace(replace(replace(s.name, chr(13), ''), chr(10), ''), '^[ \t\n\x0B\f\r\xA0]+|[ \t\n\x0B\f\r\xA0]+$', '', 'g') AS name
FROM ship_to_nodes s LEFT JOIN found f ON f.start_id = s.node_id
WHERE s.node_type = 'SHIPTO' AND s.disabled = 0
"""


def materials_mart(materials: DataFrame) -> DataFrame:
    """Enabled products with trimmed brand, size, category, ean and clean name."""
    rows = materials.where(F.col("disabled") == 0).select(
        "product_id", trim_space("brand").alias("brand"), "size", "category", "ean",
        strip_newlines("name").alias("name"))
    return latest_per_key(rows, ["product_id"], [F.col(c).desc_nulls_last()
                                                 for c in ("brand", "size", "category", "ean", "name")])


MATERIALS_MART_SQL = r"""
SELECT DISTINCT product_id,
       regexp_replace(brand, '^[ \t\n\x0B\f\r\xA0]+|[ \t\n\x0B\f\r\xA0]+$', '', 'g') AS brand,
       size, category, ean, replace(replace(name, chr(13), ''), chr(10), '') AS name
FROM materials WHERE disabled = 0
"""

# ------------------------------------------------------------------ orders


def orders_delivery(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per order: ordered and delivered volume and value, first/last delivery, lead days.

    Both sides are aggregated to one row per order before the join, so the
    join is one-to-one; orders without deliveries are kept with zeros.
    """
    lines = order_lines.dropDuplicates(["order_id", "line_no"])
    ordered = lines.groupBy("order_id").agg(
        F.min("order_ts").alias("order_ts"), F.count(F.lit(1)).alias("n_lines"),
        F.sum("qty").alias("ordered_qty"))
    shipped = (
        current_deliveries(deliveries).where(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(
            F.count(F.lit(1)).alias("n_delivery_lines"), F.sum("qty").alias("delivered_qty"),
            F.sum("value").alias("delivered_value"), F.min("ship_ts").alias("first_ship_ts"),
            F.max("ship_ts").alias("last_ship_ts"))
    )
    zero_value = F.lit(0).cast("decimal(38,10)")
    return ordered.join(shipped, "order_id", "left").select(
        "order_id", "order_ts", "n_lines", "ordered_qty",
        F.coalesce("n_delivery_lines", F.lit(0)).cast("long").alias("n_delivery_lines"),
        F.coalesce("delivered_qty", F.lit(0.0)).alias("delivered_qty"),
        F.coalesce("delivered_value", zero_value).cast("decimal(38,10)").alias("delivered_value"),
        "first_ship_ts", "last_ship_ts",
        F.date_diff(F.to_date("first_ship_ts"), F.to_date("order_ts")).cast("int").alias("lead_days"),
    )


ORDERS_DELIVERY_SQL = f"""
WITH cur AS ({{cur}}),
lines AS (SELECT DISTINCT ON (order_id, line_no) * FROM order_lines),
o AS (SELECT order_id, min(order_ts) AS order_ts, count(*) AS n_lines, sum(qty) AS ordered_qty FROM lines GROUP BY order_id),
d AS (SELECT order_id, count(*) AS n, sum(qty) AS q, sum(value) AS v, min(ship_ts) AS f, max(ship_ts) AS l
      FROM cur WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.order_ts, o.n_lines, o.ordered_qty, coalesce(d.n, 0) AS n_delivery_lines,
       coalesce(d.q, 0.0) AS delivered_qty, CAST(coalesce(d.v, 0) AS DECIMAL(38,10)) AS delivered_value,
       d.f AS first_ship_ts, d.l AS last_ship_ts,
       CAST(date_diff('day', CAST(o.order_ts AS DATE), CAST(d.f AS DATE)) AS INTEGER) AS lead_days
FROM o LEFT JOIN d USING (order_id)
"""

# ------------------------------------------------------------------ weekly


def _week(col) -> F.Column:
    return F.to_date(F.date_trunc("week", col))


def client_sellin_weekly(deliveries: DataFrame, ship_to_nodes: DataFrame) -> DataFrame:
    """Weekly sell-in per client and product from the current deliveries."""
    d = deliveries_with_client(deliveries, ship_to_nodes)
    out = d.groupBy("client_id", "product_id", _week("ship_ts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"), F.sum("value").alias("value"))
    return out.withColumn("value", F.coalesce("value", F.lit(0).cast("decimal(38,10)")).cast("decimal(38,10)"))


CLIENT_SELLIN_WEEKLY_SQL = SHIPTO_WALK_SQL.replace("WHERE node_type = 'SHIPTO'", "") + f""",
cur AS ({{cur}})
SELECT f.client_id, c.product_id, CAST(date_trunc('week', c.ship_ts) AS DATE) AS week_start,
       count(*) AS lines, sum(c.qty) AS qty, CAST(coalesce(sum(c.value), 0) AS DECIMAL(38,10)) AS value
FROM cur c LEFT JOIN found f ON f.start_id = c.shipto_id
GROUP BY ALL
"""


def rolling_volumes(deliveries: DataFrame, baseline_in: DataFrame, start: str) -> DataFrame:
    """Weekly actual against plan per product from the week of ``start``.

    Actuals and plan are reduced to one row per (product, week) before they
    meet, so the windows run over a few hundred weeks per product at most.
    """
    first_week = F.to_date(F.date_trunc("week", F.lit(start).cast("timestamp_ntz")))
    horizon = F.date_sub(first_week, 21)
    actual = (current_deliveries(deliveries).select("product_id", _week("ship_ts").alias("week_start"), "qty")
              .where(F.col("week_start") >= horizon)
              .groupBy("product_id", "week_start").agg(F.sum("qty").alias("actual")))
    plan = (current_baseline(baseline_in).select("product_id", _week("week_start").alias("week_start"), "qty")
            .where(F.col("week_start") >= horizon)
            .groupBy("product_id", "week_start").agg(F.sum("qty").alias("plan")))
    both = actual.join(plan, ["product_id", "week_start"], "full_outer").select(
        "product_id", "week_start", F.coalesce("actual", F.lit(0.0)).alias("actual"),
        F.coalesce("plan", F.lit(0.0)).alias("plan"))
    by_day = Window.partitionBy("product_id").orderBy(F.unix_date("week_start")).rangeBetween(-21, 0)
    both = both.withColumn("actual_4w", F.sum("actual").over(by_day))
    running = Window.partitionBy("product_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return (both.where(F.col("week_start") >= first_week)
            .withColumn("gap", F.col("actual") - F.col("plan"))
            .withColumn("cum_gap", F.sum("gap").over(running))
            .select("product_id", "week_start", "actual", "plan", "gap", "actual_4w", "cum_gap"))


ROLLING_VOLUMES_SQL = f"""
WITH cur AS ({{cur}}), base AS ({{base}}),
a AS (SELECT product_id, CAST(date_trunc('week', ship_ts) AS DATE) AS w, sum(qty) AS actual FROM cur GROUP BY ALL),
p AS (SELECT product_id, CAST(date_trunc('week', week_start) AS DATE) AS w, coalesce(sum(qty), 0) AS plan FROM base GROUP BY ALL),
j AS (SELECT coalesce(a.product_id, p.product_id) AS product_id, coalesce(a.w, p.w) AS w,
             coalesce(a.actual, 0.0) AS actual, coalesce(p.plan, 0.0) AS plan
      FROM a FULL OUTER JOIN p ON a.product_id = p.product_id AND a.w = p.w),
s AS (SELECT CAST(date_trunc('week', TIMESTAMP '{{start}}') AS DATE) AS s)
SELECT j.product_id, j.w AS week_start, j.actual, j.plan, j.actual - j.plan AS gap,
       (SELECT sum(x.actual) FROM j x WHERE x.product_id = j.product_id AND x.w BETWEEN j.w - 21 AND j.w) AS actual_4w,
       (SELECT sum(x.actual - x.plan) FROM j x, s WHERE x.product_id = j.product_id AND x.w >= s.s AND x.w <= j.w) AS cum_gap
FROM j, s WHERE j.w >= s.s
"""


def year_end_estimate(deliveries: DataFrame, baseline_in: DataFrame, year: int, as_of: str) -> DataFrame:
    """Actual shipments of ``year`` before ``as_of`` plus the plan for the rest of it."""
    jan1 = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    next_jan1 = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    cut = F.lit(as_of).cast("date").cast("timestamp_ntz")
    actual = (current_deliveries(deliveries).where((F.col("ship_ts") >= jan1) & (F.col("ship_ts") < cut))
              .groupBy("product_id").agg(F.sum("qty").alias("actual_to_date")))
    plan = (current_baseline(baseline_in)
            .where((F.col("week_start") >= cut) & (F.col("week_start") < next_jan1) & F.col("qty").isNotNull())
            .groupBy("product_id").agg(F.sum("qty").alias("plan_rest")))
    return actual.join(plan, "product_id", "full_outer").select(
        "product_id", F.lit(year).cast("int").alias("year"),
        F.coalesce("actual_to_date", F.lit(0.0)).alias("actual_to_date"),
        F.coalesce("plan_rest", F.lit(0.0)).alias("plan_rest"),
        (F.coalesce("actual_to_date", F.lit(0.0)) + F.coalesce("plan_rest", F.lit(0.0))).alias("estimate"))


YEAR_END_ESTIMATE_SQL = f"""
WITH cur AS ({{cur}}), base AS ({{base}}),
a AS (SELECT product_id, sum(qty) AS q FROM cur
      WHERE ship_ts >= make_timestamp({{year}}, 1, 1, 0, 0, 0) AND ship_ts < CAST(DATE '{{as_of}}' AS TIMESTAMP) GROUP BY 1),
p AS (SELECT product_id, sum(qty) AS q FROM base
      WHERE qty IS NOT NULL AND week_start >= CAST(DATE '{{as_of}}' AS TIMESTAMP) AND week_start < make_timestamp({{year}} + 1, 1, 1, 0, 0, 0) GROUP BY 1)
SELECT coalesce(a.product_id, p.product_id) AS product_id, CAST({{year}} AS INTEGER) AS year,
       coalesce(a.q, 0.0) AS actual_to_date, coalesce(p.q, 0.0) AS plan_rest,
       coalesce(a.q, 0.0) + coalesce(p.q, 0.0) AS estimate
FROM a FULL OUTER JOIN p USING (product_id)
"""

# ------------------------------------------------------------------ prices


def price_list(conditions: DataFrame) -> DataFrame:
    """Dated PRICE records as non-overlapping ``[valid_from, valid_to)`` intervals.

    Groups are (product, client), a null client being the default price.
    Records with the same start keep the greatest loaded_ts, then cond_id.
    """
    prices = conditions.where((F.col("kind") == "PRICE") & F.col("value").isNotNull())
    intervals = validity_intervals(prices, ["product_id", "client_id"], "valid_from",
                                   [F.col("loaded_ts").desc_nulls_last(), F.col("cond_id").desc_nulls_last()])
    return intervals.select("product_id", "client_id", "valid_from", "valid_to", F.col("value").alias("price"))


PRICE_LIST_SQL = """
WITH p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, client_id, valid_from ORDER BY loaded_ts DESC, cond_id DESC) AS rn
    FROM conditions WHERE kind = 'PRICE' AND value IS NOT NULL) WHERE rn = 1)
SELECT product_id, client_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id, client_id ORDER BY valid_from) AS valid_to, value AS price
FROM p
"""


def price_at(rows: DataFrame, intervals: DataFrame, ts_col: str, out_col: str = "price") -> DataFrame:
    """Add the price valid at ``ts_col`` for the row's product and client.

    The client's own interval wins; otherwise the default (null client)
    interval of the product. Null when neither covers the time.
    """
    own = intervals.where(F.col("client_id").isNotNull()).select(
        F.col("product_id").alias("_p"), F.col("client_id").alias("_c"),
        F.col("valid_from").alias("_f"), F.col("valid_to").alias("_t"), F.col("price").alias("_own"))
    default = intervals.where(F.col("client_id").isNull()).select(
        F.col("product_id").alias("_dp"), F.col("valid_from").alias("_df"),
        F.col("valid_to").alias("_dt"), F.col("price").alias("_default"))
    ts = F.col(ts_col)
    step = rows.join(own, (F.col("product_id") == F.col("_p")) & (F.col("client_id") == F.col("_c"))
                     & in_interval(ts, F.col("_f"), F.col("_t")), "left")
    step = step.join(default, (F.col("product_id") == F.col("_dp"))
                     & in_interval(ts, F.col("_df"), F.col("_dt")), "left")
    return step.withColumn(out_col, F.coalesce("_own", "_default")).drop(
        "_p", "_c", "_f", "_t", "_own", "_dp", "_df", "_dt", "_default")


def delivery_value_at_price(deliveries: DataFrame, conditions: DataFrame, ship_to_nodes: DataFrame) -> DataFrame:
    """Every current delivery line valued at the list price valid on its ship date."""
    d = deliveries_with_client(deliveries, ship_to_nodes).select(
        "delivery_id", "line_no", "product_id", "client_id", "ship_ts", "qty")
    priced = price_at(d, price_list(conditions), "ship_ts", "list_price")
    return priced.select("delivery_id", "line_no", "product_id", "ship_ts", "qty", "list_price",
                         (F.col("qty") * F.col("list_price")).alias("list_value"))


DELIVERY_VALUE_AT_PRICE_SQL = SHIPTO_WALK_SQL.replace("WHERE node_type = 'SHIPTO'", "") + f""",
cur AS ({{cur}}),
pl AS ({PRICE_LIST_SQL}),
d AS (SELECT c.*, f.client_id FROM cur c LEFT JOIN found f ON f.start_id = c.shipto_id)
SELECT d.delivery_id, d.line_no, d.product_id, d.ship_ts, d.qty,
       coalesce(o.price, g.price) AS list_price, d.qty * coalesce(o.price, g.price) AS list_value
FROM d
LEFT JOIN pl o ON o.product_id = d.product_id AND o.client_id = d.client_id
     AND o.valid_from <= d.ship_ts AND (o.valid_to IS NULL OR d.ship_ts < o.valid_to)
LEFT JOIN pl g ON g.product_id = d.product_id AND g.client_id IS NULL
     AND g.valid_from <= d.ship_ts AND (g.valid_to IS NULL OR d.ship_ts < g.valid_to)
"""

# Current deliveries and current baseline as DuckDB subqueries.
CURRENT_DELIVERIES_SUBQUERY = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT d.* REPLACE ({stamp_sql('STAMP')} AS STAMP),
         row_number() OVER (PARTITION BY delivery_id, line_no ORDER BY {stamp_sql('STAMP')} DESC, qty DESC) AS rn
  FROM deliveries d) WHERE rn = 1
"""

CURRENT_BASELINE_SUBQUERY = """
SELECT * EXCLUDE (rn) FROM (
  SELECT b.*, row_number() OVER (PARTITION BY product_id, client_id, week_start
    ORDER BY loaded_ts DESC NULLS LAST, file_name DESC NULLS LAST, qty DESC NULLS LAST, need_processing DESC NULLS LAST) AS rn
  FROM baseline_in b) WHERE rn = 1
"""


def fill_sql(template: str, **params) -> str:
    """Put the shared subqueries and parameters into a test SQL template."""
    return template.format(cur=CURRENT_DELIVERIES_SUBQUERY, base=CURRENT_BASELINE_SUBQUERY, **params)
