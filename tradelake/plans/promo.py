"""The night's promotion recalculation.

Selection of promotions hit by incidents, blocking, product resolution,
plan and actual parameters, support allocation, rates, totals and the
day-over-day difference. Every step is a DataFrame plan over the current
state of the change-recorded tables (``tradelake.plans.current``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.text import brand_key
from tradelake.operators.intervals import in_interval, validity_intervals
from tradelake.operators.joins import broadcast_ids, spread
from tradelake.operators.latest import latest_per_key
from tradelake.plans.current import (
    active_pairs,
    active_promos,
    current_baseline,
    current_promo_products,
    current_promos,
    deliveries_with_client,
    shipto_clients,
    stamp_sql,
)
from tradelake.plans.marts import SHIPTO_WALK_SQL, price_at, price_list

RATE_KINDS = ["COGS", "TI", "RA", "SHOPPER"]

BLOCK_SCHEMA = "promo_id bigint, handler_id string, blocked_ts timestamp_ntz, released_ts timestamp_ntz"


def _ts(value: str) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


# ------------------------------------------------------------- selection


def select_for_recalculation(promos: DataFrame, incidents: DataFrame, ts: str) -> DataFrame:
    """Enabled current live promotions whose client has an incident open at ``ts``."""
    at = _ts(ts)
    open_incidents = (
        incidents.where((F.col("created_ts") <= at) & (F.col("processed_ts").isNull() | (F.col("processed_ts") > at)))
        .groupBy("client_id").agg(F.count_distinct("incident_id").alias("n_incidents"))
    )
    return active_promos(promos).select("promo_id", "client_id").join(
        open_incidents, "client_id").select("promo_id", "client_id", "n_incidents")


def block_promos(blocks: DataFrame, selection: DataFrame, handler_id: str, ts: str) -> DataFrame:
    """New blocks for selected promotions without an open block (one per id)."""
    open_blocks = blocks.where(F.col("released_ts").isNull()).select("promo_id")
    return (selection.select("promo_id").distinct().join(open_blocks, "promo_id", "left_anti")
            .select("promo_id", F.lit(handler_id).alias("handler_id"), _ts(ts).alias("blocked_ts"),
                    F.lit(None).cast("timestamp_ntz").alias("released_ts")))


def release_promos(blocks: DataFrame, handler_id: str, ts: str) -> DataFrame:
    """The open blocks of ``handler_id``, released at ``ts``."""
    mine = blocks.where((F.col("handler_id") == handler_id) & F.col("released_ts").isNull())
    return mine.withColumn("released_ts", _ts(ts))


def current_blocks(events: DataFrame) -> DataFrame:
    """One row for each block; ``released_ts`` is null until an event releases it."""
    return events.groupBy("promo_id", "handler_id", "blocked_ts").agg(F.max("released_ts").alias("released_ts"))


# ------------------------------------------------------------- products


def _ruled_products(materials: DataFrame) -> DataFrame:
    """The enabled products that rules can cover: product_id, bkey, size."""
    return (materials.where((F.col("disabled") == 0) & F.col("size").isNotNull())
            .select("product_id", brand_key("brand").alias("bkey"), "size")
            .where(F.col("bkey").isNotNull()))


def products_by_rule(promos: DataFrame, materials: DataFrame, used: DataFrame | None = None) -> DataFrame:
    """The enabled products that the brand and size rule of each promotion covers.

    Each promotion's size range is expanded into the sizes its brand has
    (one row per brand lists them, combined map-side), so the join key is
    (brand, size) rather than brand alone: a popular brand's promotions and
    products never meet in one task, and no size without products is made.

    With ``used`` (see ``used_products``), only the products that the
    promotion's client used in its period; no other pair is made.
    """
    products = _ruled_products(materials)
    brand_sizes = products.groupBy("bkey").agg(F.array_sort(F.collect_set("size")).alias("_sizes"))
    terms = ["promo_id", "client_id", "start_ts", "end_ts"] if used else ["promo_id"]
    promo = (promos.select(*terms, brand_key("brand").alias("bkey"), "size_min", "size_max")
             .where(F.col("bkey").isNotNull() & F.col("size_min").isNotNull() & F.col("size_max").isNotNull()))
    in_range = F.filter("_sizes", lambda x: (x >= F.col("size_min")) & (x <= F.col("size_max")))
    sizes = promo.join(brand_sizes, "bkey").select(*terms, "bkey", F.explode(in_range).alias("size"))
    if used:
        met = sizes.join(products.join(used, "product_id"), ["client_id", "bkey", "size"]).where(
            (F.to_date("start_ts") <= F.col("last_day")) & (F.col("first_day") <= F.to_date("end_ts")))
    else:
        met = sizes.join(products, ["bkey", "size"])
    return met.select("promo_id", "product_id").distinct()


def used_products(*facts: DataFrame) -> DataFrame:
    """The products that each client has facts (client_id, product_id, _day) for, with the first and last day."""
    return reduce(DataFrame.unionByName, facts).groupBy("client_id", "product_id").agg(
        F.min("_day").alias("first_day"), F.max("_day").alias("last_day"))


def baseline_days(baseline_in: DataFrame) -> DataFrame:
    """The clients' baseline weeks as facts for ``used_products``."""
    return baseline_in.where(F.col("qty").isNotNull()).select("client_id", "product_id", F.to_date("week_start").alias("_day"))


def delivery_days(deliveries: DataFrame, ship_to_nodes: DataFrame) -> DataFrame:
    """The clients' ship days, of all versions of deliveries, as facts for ``used_products``."""
    clients = shipto_clients(ship_to_nodes).where(F.col("client_id").isNotNull()).select(
        F.col("node_id").alias("shipto_id"), "client_id")
    return deliveries.select("shipto_id", "product_id", F.to_date("ship_ts").alias("_day")).join(
        broadcast_ids(clients), "shipto_id").select("client_id", "product_id", "_day")


def product_classes(materials: DataFrame) -> DataFrame:
    """Each enabled product with its class: a rule covers all products of a class or none.

    Products of one class have the same brand and size. The smallest
    product_id of a class is its ``class_id``.
    """
    looks = _ruled_products(materials).groupBy("product_id").agg(
        F.array_sort(F.collect_set(F.struct("bkey", "size"))).alias("_look"))
    classes = looks.groupBy("_look").agg(F.min("product_id").alias("class_id"))
    return looks.join(classes, "_look").select("product_id", "class_id")


def covered_classes(promos: DataFrame, materials: DataFrame, classes: DataFrame) -> DataFrame:
    """The product classes that each active promotion's rule covers.

    With the products of each class, these are all pairs of
    ``resolve_promo_products``, in rows that don't grow with the products.
    """
    first = materials.join(classes.select(F.col("class_id").alias("product_id")), "product_id", "left_semi")
    return products_by_rule(active_promos(promos), first).withColumnRenamed("product_id", "class_id")


def count_products(promo_products: DataFrame, covered: DataFrame, classes: DataFrame) -> DataFrame:
    """``n_products`` of each promotion: its enabled current live pairs and all that its rule covers, each product once."""
    by_rule = covered.join(classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("_n")), "class_id").select("promo_id", "_n")
    others = (current_promo_products(promo_products).where((F.col("disabled") == 0) & F.col("product_id").isNotNull())
              .select("promo_id", "product_id").join(classes, "product_id", "left")
              .join(covered, ["promo_id", "class_id"], "left_anti").select("promo_id", F.lit(1).cast("long").alias("_n")))
    return by_rule.unionByName(others).groupBy("promo_id").agg(F.sum("_n").alias("n_products"))


def resolve_promo_products(promos: DataFrame, promo_products: DataFrame, materials: DataFrame,
                           used: DataFrame | None = None) -> DataFrame:
    """Products covered by each active promotion's rule, and which of these pairs are new.

    With ``used``, only the pairs that the promotion's client used in its period.
    """
    resolved = products_by_rule(active_promos(promos), materials, used)
    existing = (current_promo_products(promo_products).where(F.col("disabled") == 0)
                .select("promo_id", "product_id", F.lit(True).alias("_existing")))
    return resolved.join(existing, ["promo_id", "product_id"], "left").select(
        "promo_id", "product_id", F.col("_existing").isNull().alias("is_new"))


# ------------------------------------------------------------- plan


def week_number(day: F.Column) -> F.Column:
    """The number of a day's week, Monday first."""
    return F.floor(F.date_diff(day, F.lit("1970-01-05").cast("date")) / 7)


def in_period(pairs: DataFrame, facts: DataFrame, span: DataFrame) -> DataFrame:
    """Rows of ``facts`` (client_id, product_id, _day, ...) within the dates of each pair of the same client and product.

    Pairs are expanded by week, only over the weeks that the one-row ``span``
    (its first and last day) covers, and the exact dates are tested in the
    join: an open end such as the year 9999 adds no rows.
    """
    low, high = span.first()
    first, last = F.to_date("start_ts"), F.to_date("end_ts")
    start, end = F.greatest(first, F.lit(low)), F.least(last, F.lit(high))
    weeks = pairs.where((first <= last) & (start <= end)).select(
        "promo_id", "product_id", "client_id", start.alias("_first"), end.alias("_last"),
        F.explode(F.sequence(week_number(start), week_number(end))).alias("_week"))
    met = weeks.join(facts.withColumn("_week", week_number(F.col("_day"))), ["client_id", "product_id", "_week"])
    return met.where(F.col("_day").between(F.col("_first"), F.col("_last")))


def planned_baselines(promos: DataFrame, promo_products: DataFrame, baseline_in: DataFrame) -> DataFrame:
    """Each active pair with ``baseline_qty``: the client's weeks of the product starting within the promotion's dates."""
    pairs = active_pairs(promos, promo_products)
    base = current_baseline(baseline_in).where(F.col("qty").isNotNull()).select(
        "product_id", "client_id", F.to_date("week_start").alias("_day"), F.col("qty").alias("_qty"))
    span = baseline_in.agg(F.to_date(F.min("week_start")), F.to_date(F.max("week_start")))
    sums = in_period(pairs, base, span).groupBy("promo_id", "product_id").agg(F.sum("_qty").alias("_base"))
    return pairs.join(sums, ["promo_id", "product_id"], "left").withColumn(
        "baseline_qty", F.coalesce("_base", F.lit(0.0))).drop("_base")


def plan_parameters(promos: DataFrame, promo_products: DataFrame, baseline_in: DataFrame,
                    conditions: DataFrame) -> DataFrame:
    """Planned baseline, incremental volume and value of each active pair.

    The price is the list price valid on the start date, the client's own
    before the default.
    """
    pairs = planned_baselines(promos, promo_products, baseline_in)
    out = price_at(pairs, price_list(conditions), "start_ts", "price")
    out = out.withColumn("plan_incremental_qty", F.col("baseline_qty") * F.col("uplift_pct") / 100)
    return out.select("promo_id", "product_id", "baseline_qty", "plan_incremental_qty", "price",
                      (F.col("plan_incremental_qty") * F.col("price")).alias("plan_incremental_value"))


# ------------------------------------------------------------- actuals


def promo_actuals(promos: DataFrame, promo_products: DataFrame, deliveries: DataFrame,
                  ship_to_nodes: DataFrame) -> DataFrame:
    """Actual shipped volume and value of each active pair within its dates.

    Deliveries are first reduced to one row per client, product and day.
    """
    pairs = active_pairs(promos, promo_products)
    daily = (deliveries_with_client(deliveries, ship_to_nodes).where(F.col("client_id").isNotNull())
             .groupBy("client_id", "product_id", F.to_date("ship_ts").alias("_day"))
             .agg(F.sum("qty").alias("_qty"), F.sum("value").alias("_value")))
    span = deliveries.agg(F.to_date(F.min("ship_ts")), F.to_date(F.max("ship_ts")))
    hits = in_period(pairs, daily, span).groupBy("promo_id", "product_id").agg(
        F.sum("_qty").alias("_qty"), F.sum("_value").alias("_value"))
    return pairs.select("promo_id", "product_id").join(hits, ["promo_id", "product_id"], "left").select(
        "promo_id", "product_id", F.coalesce("_qty", F.lit(0.0)).alias("actual_qty"),
        F.coalesce("_value", F.lit(0).cast("decimal(38,10)")).cast("decimal(38,10)").alias("actual_value"))


def actual_parameters(planned: DataFrame, actuals: DataFrame) -> DataFrame:
    """Actual increment and uplift of each pair against its planned baseline."""
    j = planned.select("promo_id", "product_id", "baseline_qty").join(
        actuals.select("promo_id", "product_id", "actual_qty"), ["promo_id", "product_id"])
    inc = F.col("actual_qty") - F.col("baseline_qty")
    return j.select(
        "promo_id", "product_id", "baseline_qty", "actual_qty", inc.alias("actual_incremental_qty"),
        F.when(F.col("baseline_qty") != 0, inc / F.col("baseline_qty") * 100).alias("actual_uplift_pct"))


# ------------------------------------------------------------- supports


def allocate_support(supports: DataFrame, promos: DataFrame, promo_products: DataFrame) -> DataFrame:
    """Each live support cost shared among its linked promotions by planned volume.

    Shares are proportional to the promotions' planned volume, or equal
    when that adds up to zero, so a support's allocations add up to its cost.
    """
    s = supports.where(F.col("scenario_id").isNull() & F.col("cost").isNotNull())
    links = (s.select("support_id", F.col("cost").cast("double").alias("cost"),
                      F.explode(F.array_distinct("promo_ids")).alias("promo_id"))
             .where(F.col("promo_id").isNotNull()).dropDuplicates(["support_id", "promo_id"]))
    live = current_promos(promos).where(F.col("disabled") == 0).select("promo_id").distinct()
    links = links.join(live, "promo_id", "left_semi")
    weights = (current_promo_products(promo_products).where(F.col("disabled") == 0)
               .groupBy("promo_id").agg(F.sum(F.coalesce("plan_qty", F.lit(0.0))).alias("weight")))
    links = links.join(weights, "promo_id", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    # Totals per support are combined map-side and joined back, so a support linked to a
    # large share of the promotions is a skewed join key AQE can split, not one window task.
    totals = links.groupBy("support_id").agg(F.sum("weight").alias("_total"), F.count(F.lit(1)).alias("_n"))
    total, n = F.col("_total"), F.col("_n")
    allocated = F.when(total != 0, F.col("cost") * F.col("weight") / total).otherwise(F.col("cost") / n)
    return links.join(totals, "support_id").select("support_id", "promo_id", "weight", allocated.alias("allocated"))


# ------------------------------------------------------------- rates


def apply_rates(promos: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per active promotion and rate kind, the rate valid on its start date.

    A rate of the promotion's client wins over the default; among those,
    the greatest valid_from, then loaded_ts, then cond_id. The rates become
    validity intervals per (kind, year, client), so each promotion matches
    at most one interval of its own and one default: no candidate pairs.
    """
    p = active_promos(promos).select("promo_id", "client_id", "budget_year", "start_ts")
    wanted = p.select("promo_id", "client_id", "budget_year", "start_ts",
                      F.explode(F.array(*[F.lit(k) for k in RATE_KINDS])).alias("kind"))
    rates = conditions.where(F.col("kind").isin(RATE_KINDS) & F.col("value").isNotNull())
    intervals = validity_intervals(rates, ["kind", "budget_year", "client_id"], "valid_from", [
        F.col("loaded_ts").desc_nulls_last(), F.col("cond_id").desc_nulls_last(), F.col("value").desc_nulls_last()])
    own = intervals.where(F.col("client_id").isNotNull()).select(
        F.col("kind").alias("_kind"), F.col("budget_year").alias("_year"), F.col("client_id").alias("_client"),
        F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), F.col("value").alias("_own"))
    default = intervals.where(F.col("client_id").isNull()).select(
        F.col("kind").alias("_dkind"), F.col("budget_year").alias("_dyear"),
        F.col("valid_from").alias("_dfrom"), F.col("valid_to").alias("_dto"), F.col("value").alias("_default"))
    start = F.col("start_ts")
    out = wanted.join(own,
                      (F.col("kind") == F.col("_kind")) & (F.col("budget_year") == F.col("_year"))
                      & (F.col("client_id") == F.col("_client")) & in_interval(start, F.col("_from"), F.col("_to")),
                      "left")
    # Default rates have few (kind, year) keys, so a year's promotions are spread over parts.
    out, default = spread(out, default, "promo_id")
    out = out.join(default.withColumnRenamed("_part", "_dpart"),
                   (F.col("_part") == F.col("_dpart")) & (F.col("kind") == F.col("_dkind")) & (F.col("budget_year") == F.col("_dyear"))
                   & in_interval(start, F.col("_dfrom"), F.col("_dto")), "left")
    return out.select(
        "promo_id", "kind",
        F.when(F.col("_own").isNotNull(), F.col("_own")).otherwise(F.col("_default")).alias("rate"),
        F.when(F.col("_own").isNotNull(), F.lit("CLIENT"))
        .when(F.col("_default").isNotNull(), F.lit("DEFAULT")).alias("source"))


# ------------------------------------------------------------- totals


def promo_totals(promos: DataFrame, plan: DataFrame, actual: DataFrame, support: DataFrame) -> DataFrame:
    """Promotion-level sums of plan, actual and support for every active promotion."""
    p = active_promos(promos).select("promo_id", "client_id")
    pl = plan.groupBy("promo_id").agg(
        F.sum("baseline_qty").alias("plan_baseline_qty"), F.sum("plan_incremental_qty").alias("plan_incremental_qty"),
        F.sum("plan_incremental_value").alias("plan_incremental_value"))
    ac = actual.groupBy("promo_id").agg(
        F.sum("actual_qty").alias("actual_qty"), F.sum("actual_incremental_qty").alias("actual_incremental_qty"))
    su = support.groupBy("promo_id").agg(F.sum("allocated").alias("support_cost"))
    out = p.join(pl, "promo_id", "left").join(ac, "promo_id", "left").join(su, "promo_id", "left")
    cols = ["plan_baseline_qty", "plan_incremental_qty", "plan_incremental_value", "actual_qty",
            "actual_incremental_qty", "support_cost"]
    return out.select("promo_id", "client_id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in cols])


def promo_roi(totals: DataFrame) -> DataFrame:
    """Return of each active promotion: planned incremental value per unit of support cost.

    ``roi`` is null when the promotion carries no support cost; ``actual_roi``
    values the actual increment at the planned value per unit.
    """
    unit_value = F.when(F.col("plan_incremental_qty") != 0,
                        F.col("plan_incremental_value") / F.col("plan_incremental_qty"))
    actual_value = F.col("actual_incremental_qty") * unit_value
    cost = F.when(F.col("support_cost") != 0, F.col("support_cost"))
    return totals.select("promo_id", "client_id", "plan_incremental_value", "support_cost",
                         (F.col("plan_incremental_value") / cost).alias("roi"),
                         actual_value.alias("actual_incremental_value"), (actual_value / cost).alias("actual_roi"))


# ------------------------------------------------------------- difference


VALUES_SCHEMA = "promo_id bigint, product_id bigint, qty double, day date"


def _day(day: str) -> tuple[F.Column, F.Column]:
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    return start, F.timestamp_add("DAY", F.lit(1), start)


def _latest_values(records: DataFrame, day: str) -> DataFrame:
    last = latest_per_key(records, ["promo_id", "product_id"], [
        F.col("STAMP").desc(), F.col("plan_qty").desc_nulls_last(), F.col("disabled").desc_nulls_last()])
    value = F.when((F.col("disabled") == 1) | F.col("plan_qty").isNull(), F.lit(0.0)).otherwise(F.col("plan_qty"))
    return last.select("promo_id", "product_id", value.alias("qty"), F.lit(day).cast("date").alias("day"))


def values_before(promo_products: DataFrame, day: str) -> DataFrame:
    """The planned volume of every live pair just before ``day``, from its whole history."""
    return _latest_values(promo_products.where(F.col("scenario_id").isNull() & (F.col("STAMP") < _day(day)[0])), day)


def values_changed(promo_products: DataFrame, day: str) -> DataFrame:
    """The planned volume, at the end of ``day``, of the live pairs with a record of that day; no other record is read."""
    start, end = _day(day)
    return _latest_values(promo_products.where(
        F.col("scenario_id").isNull() & (F.col("STAMP") >= start) & (F.col("STAMP") < end)), day)


def daily_difference(changed: DataFrame, previous: DataFrame) -> DataFrame:
    """Pairs whose planned volume is another than before, with both values; a new pair had none."""
    before = previous.select("promo_id", "product_id", F.col("qty").alias("_before"))
    out = changed.join(before, ["promo_id", "product_id"], "left").select(
        "promo_id", "product_id", F.col("qty").alias("current_qty"), F.coalesce("_before", F.lit(0.0)).alias("previous_qty"))
    return out.where(F.col("current_qty") != F.col("previous_qty")).withColumn(
        "difference", F.col("current_qty") - F.col("previous_qty"))


def with_new_products(promo_products: DataFrame, new: DataFrame) -> DataFrame:
    """The enabled current live pairs and the new ones, each pair once, as change records."""
    current = current_promo_products(promo_products).where(F.col("disabled") == 0).withColumn("scenario_id", F.lit(None).cast("long"))
    return current.select(*new.columns).unionByName(new)


def new_products(resolved: DataFrame, ts: str) -> DataFrame:
    """Change records of the resolved pairs that are new, without a planned volume yet."""
    return resolved.where("is_new").select(
        "promo_id", F.lit(None).cast("long").alias("scenario_id"), "product_id", F.lit(None).cast("double").alias("plan_qty"),
        F.lit(None).cast("double").alias("correction_qty"), F.lit(0).alias("disabled"), _ts(ts).alias("STAMP"))


# ------------------------------------------------------------- incidents


def newly_closed(incidents: DataFrame, ts: str) -> DataFrame:
    """The incidents that a success at ``ts`` closes, with their process time."""
    return incidents.where(F.col("processed_ts").isNull() & (F.col("created_ts") <= _ts(ts))).select(
        "incident_id", _ts(ts).alias("processed_ts"))


def with_closings(incidents: DataFrame, closings: DataFrame) -> DataFrame:
    """The incidents with the process times that earlier nights gave them."""
    closed = closings.groupBy("incident_id").agg(F.min("processed_ts").alias("_closed"))
    return incidents.join(closed, "incident_id", "left").withColumn(
        "processed_ts", F.coalesce("processed_ts", "_closed")).select(*incidents.columns)


def recalculated(selection: DataFrame, blocks: DataFrame, counts: DataFrame, plan: DataFrame, handler_id: str, ts: str) -> DataFrame:
    """One row for each promotion of a night: its incidents, who blocks it, and its planned volume and value."""
    blocked = blocks.where(F.col("released_ts").isNull()).groupBy("promo_id").agg(F.min_by("handler_id", "blocked_ts").alias("blocked_by"))
    sums = plan.groupBy("promo_id").agg(F.sum("baseline_qty").alias("baseline_qty"),
                                        F.sum("plan_incremental_value").alias("incremental_value"))
    out = selection.join(blocked, "promo_id", "left").join(counts, "promo_id", "left").join(sums, "promo_id", "left")
    return out.select(
        F.lit(handler_id).alias("handler_id"), "promo_id", _ts(ts).alias("run_ts"), "n_incidents", "blocked_by",
        F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products"),
        *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("baseline_qty", "incremental_value")))


def close_incidents(incidents: DataFrame, ts: str) -> DataFrame:
    """Open incidents created up to ``ts`` get ``ts`` as their process time."""
    at = _ts(ts)
    close = F.col("processed_ts").isNull() & (F.col("created_ts") <= at)
    return incidents.withColumn("processed_ts", F.when(close, at).otherwise(F.col("processed_ts")))


# ------------------------------------------------------------- test SQL

CURRENT_PROMOS_SUBQUERY = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT p.* EXCLUDE (scenario_id) REPLACE ({stamp_sql('STAMP')} AS STAMP),
         row_number() OVER (PARTITION BY promo_id ORDER BY {stamp_sql('STAMP')} DESC, disabled DESC NULLS LAST,
           client_id DESC NULLS LAST, start_ts DESC NULLS LAST, end_ts DESC NULLS LAST,
           uplift_pct DESC NULLS LAST, name DESC NULLS LAST) AS rn
  FROM promos p WHERE scenario_id IS NULL) WHERE rn = 1
"""

CURRENT_PAIRS_SUBQUERY = """
SELECT * EXCLUDE (rn) FROM (
  SELECT pp.* EXCLUDE (scenario_id), row_number() OVER (PARTITION BY promo_id, product_id
    ORDER BY STAMP DESC, disabled DESC NULLS LAST, plan_qty DESC NULLS LAST, correction_qty DESC NULLS LAST) AS rn
  FROM promo_products pp WHERE scenario_id IS NULL) WHERE rn = 1
"""

ACTIVE_PAIRS_SUBQUERY = f"""
SELECT pp.promo_id, pp.product_id, pp.plan_qty, p.client_id, p.start_ts, p.end_ts, p.uplift_pct, p.budget_year
FROM ({CURRENT_PAIRS_SUBQUERY}) pp JOIN ({CURRENT_PROMOS_SUBQUERY}) p USING (promo_id)
WHERE pp.disabled = 0 AND p.disabled = 0 AND p.client_id IS NOT NULL
"""

CURRENT_PROMOS_SQL = CURRENT_PROMOS_SUBQUERY

CURRENT_PROMO_PRODUCTS_SQL = CURRENT_PAIRS_SUBQUERY

SELECT_FOR_RECALCULATION_SQL = f"""
SELECT p.promo_id, p.client_id, i.n AS n_incidents
FROM ({CURRENT_PROMOS_SUBQUERY}) p
JOIN (SELECT client_id, count(DISTINCT incident_id) AS n FROM incidents
      WHERE created_ts <= TIMESTAMP '{{ts}}' AND (processed_ts IS NULL OR processed_ts > TIMESTAMP '{{ts}}')
      GROUP BY client_id) i USING (client_id)
WHERE p.disabled = 0 AND p.client_id IS NOT NULL
"""

RESOLVE_PROMO_PRODUCTS_SQL = rf"""
WITH p AS (SELECT * FROM ({CURRENT_PROMOS_SUBQUERY}) WHERE disabled = 0 AND client_id IS NOT NULL),
m AS (SELECT * FROM materials WHERE disabled = 0),
r AS (SELECT DISTINCT p.promo_id, m.product_id FROM p JOIN m
      ON lower(regexp_replace(p.brand, '^[ \t\n\x0B\f\r\xA0]+|[ \t\n\x0B\f\r\xA0]+$', '', 'g'))
         = lower(regexp_replace(m.brand, '^[ \t\n\x0B\f\r\xA0]+|[ \t\n\x0B\f\r\xA0]+$', '', 'g'))
      AND m.size BETWEEN p.size_min AND p.size_max),
e AS (SELECT promo_id, product_id FROM ({CURRENT_PAIRS_SUBQUERY}) WHERE disabled = 0)
SELECT r.promo_id, r.product_id, e.promo_id IS NULL AS is_new
FROM r LEFT JOIN e USING (promo_id, product_id)
"""

PRICE_AT_START_SUBQUERY = """
SELECT a.promo_id, a.product_id,
  coalesce(
    (SELECT arg_max(c.value, (c.valid_from, c.loaded_ts, c.cond_id)) FROM conditions c
     WHERE c.kind = 'PRICE' AND c.value IS NOT NULL AND c.product_id = a.product_id
       AND c.client_id = a.client_id AND c.valid_from <= a.start_ts),
    (SELECT arg_max(c.value, (c.valid_from, c.loaded_ts, c.cond_id)) FROM conditions c
     WHERE c.kind = 'PRICE' AND c.value IS NOT NULL AND c.product_id = a.product_id
       AND c.client_id IS NULL AND c.valid_from <= a.start_ts)) AS price
FROM a
"""

BASELINE_IN_PERIOD_SUBQUERY = """
SELECT a.promo_id, a.product_id, coalesce(sum(b.qty), 0.0) AS baseline_qty
FROM a LEFT JOIN base b ON b.product_id = a.product_id AND b.client_id = a.client_id AND b.qty IS NOT NULL
  AND CAST(b.week_start AS DATE) BETWEEN CAST(a.start_ts AS DATE) AND CAST(a.end_ts AS DATE)
GROUP BY a.promo_id, a.product_id
"""

PLAN_PARAMETERS_SQL = f"""
WITH a AS ({ACTIVE_PAIRS_SUBQUERY}), base AS ({{base}}),
bq AS ({BASELINE_IN_PERIOD_SUBQUERY}), pr AS ({PRICE_AT_START_SUBQUERY})
SELECT a.promo_id, a.product_id, bq.baseline_qty, bq.baseline_qty * a.uplift_pct / 100 AS plan_incremental_qty,
       pr.price, bq.baseline_qty * a.uplift_pct / 100 * pr.price AS plan_incremental_value
FROM a JOIN bq USING (promo_id, product_id) JOIN pr USING (promo_id, product_id)
"""

ACTUALS_IN_PERIOD_SUBQUERY = """
SELECT a.promo_id, a.product_id, coalesce(sum(d.qty), 0.0) AS actual_qty,
       CAST(coalesce(sum(d.value), 0) AS DECIMAL(38,10)) AS actual_value
FROM a LEFT JOIN dc d ON d.product_id = a.product_id AND d.client_id = a.client_id
  AND CAST(d.ship_ts AS DATE) BETWEEN CAST(a.start_ts AS DATE) AND CAST(a.end_ts AS DATE)
GROUP BY a.promo_id, a.product_id
"""


def _with_walk(sql_tail: str) -> str:
    return SHIPTO_WALK_SQL.replace("WHERE node_type = 'SHIPTO'", "") + ",\n" + sql_tail


PROMO_ACTUALS_SQL = _with_walk(f"""
cur AS ({{cur}}),
dc AS (SELECT c.*, f.client_id FROM cur c JOIN found f ON f.start_id = c.shipto_id),
a AS ({ACTIVE_PAIRS_SUBQUERY})
{ACTUALS_IN_PERIOD_SUBQUERY}
""")

ACTUAL_PARAMETERS_SQL = _with_walk(f"""
cur AS ({{cur}}), base AS ({{base}}),
dc AS (SELECT c.*, f.client_id FROM cur c JOIN found f ON f.start_id = c.shipto_id),
a AS ({ACTIVE_PAIRS_SUBQUERY}),
bq AS ({BASELINE_IN_PERIOD_SUBQUERY}),
ac AS ({ACTUALS_IN_PERIOD_SUBQUERY})
SELECT promo_id, product_id, bq.baseline_qty, ac.actual_qty, ac.actual_qty - bq.baseline_qty AS actual_incremental_qty,
       CASE WHEN bq.baseline_qty <> 0 THEN (ac.actual_qty - bq.baseline_qty) / bq.baseline_qty * 100 END AS actual_uplift_pct
FROM bq JOIN ac USING (promo_id, product_id)
""")

ALLOCATE_SUPPORT_SUBQUERY = f"""
SELECT support_id, promo_id, weight,
  CASE WHEN sum(weight) OVER (PARTITION BY support_id) <> 0
       THEN cost * weight / sum(weight) OVER (PARTITION BY support_id)
       ELSE cost / count(*) OVER (PARTITION BY support_id) END AS allocated
FROM (
  SELECT l.support_id, l.promo_id, l.cost, coalesce(w.weight, 0.0) AS weight
  FROM (SELECT DISTINCT support_id, CAST(cost AS DOUBLE) AS cost, unnest(promo_ids) AS promo_id
        FROM supports WHERE scenario_id IS NULL AND cost IS NOT NULL) l
  JOIN (SELECT DISTINCT promo_id FROM ({CURRENT_PROMOS_SUBQUERY}) WHERE disabled = 0) lp ON lp.promo_id = l.promo_id
  LEFT JOIN (SELECT promo_id, sum(coalesce(plan_qty, 0.0)) AS weight FROM ({CURRENT_PAIRS_SUBQUERY})
             WHERE disabled = 0 GROUP BY promo_id) w ON w.promo_id = l.promo_id
  WHERE l.promo_id IS NOT NULL)
"""

ALLOCATE_SUPPORT_SQL = ALLOCATE_SUPPORT_SUBQUERY

APPLY_RATES_SQL = f"""
WITH p AS (SELECT promo_id, client_id, budget_year, start_ts FROM ({CURRENT_PROMOS_SUBQUERY})
           WHERE disabled = 0 AND client_id IS NOT NULL),
w AS (SELECT p.*, k.kind FROM p, (VALUES ('COGS'), ('TI'), ('RA'), ('SHOPPER')) k(kind)),
o AS (SELECT w.promo_id, w.kind, arg_max(c.value, (c.valid_from, c.loaded_ts, c.cond_id)) AS rate
      FROM w JOIN conditions c ON c.kind = w.kind AND c.budget_year = w.budget_year AND c.client_id = w.client_id
        AND c.valid_from <= w.start_ts AND c.value IS NOT NULL GROUP BY ALL),
d AS (SELECT w.promo_id, w.kind, arg_max(c.value, (c.valid_from, c.loaded_ts, c.cond_id)) AS rate
      FROM w JOIN conditions c ON c.kind = w.kind AND c.budget_year = w.budget_year AND c.client_id IS NULL
        AND c.valid_from <= w.start_ts AND c.value IS NOT NULL GROUP BY ALL)
SELECT w.promo_id, w.kind, coalesce(o.rate, d.rate) AS rate,
       CASE WHEN o.rate IS NOT NULL THEN 'CLIENT' WHEN d.rate IS NOT NULL THEN 'DEFAULT' END AS source
FROM w LEFT JOIN o USING (promo_id, kind) LEFT JOIN d USING (promo_id, kind)
"""

PROMO_TOTALS_SQL = _with_walk(f"""
cur AS ({{cur}}), base AS ({{base}}),
dc AS (SELECT c.*, f.client_id FROM cur c JOIN found f ON f.start_id = c.shipto_id),
a AS ({ACTIVE_PAIRS_SUBQUERY}),
bq AS ({BASELINE_IN_PERIOD_SUBQUERY}),
ac AS ({ACTUALS_IN_PERIOD_SUBQUERY}),
pr AS ({PRICE_AT_START_SUBQUERY}),
pl AS (SELECT a.promo_id, sum(bq.baseline_qty) AS b, sum(bq.baseline_qty * a.uplift_pct / 100) AS i,
              sum(bq.baseline_qty * a.uplift_pct / 100 * pr.price) AS v
       FROM a JOIN bq USING (promo_id, product_id) JOIN pr USING (promo_id, product_id) GROUP BY a.promo_id),
act AS (SELECT promo_id, sum(ac.actual_qty) AS q, sum(ac.actual_qty - bq.baseline_qty) AS i
        FROM ac JOIN bq USING (promo_id, product_id) GROUP BY promo_id),
su AS (SELECT promo_id, sum(allocated) AS s FROM ({ALLOCATE_SUPPORT_SUBQUERY}) GROUP BY promo_id),
pm AS (SELECT promo_id, client_id FROM ({CURRENT_PROMOS_SUBQUERY}) WHERE disabled = 0 AND client_id IS NOT NULL)
SELECT pm.promo_id, pm.client_id, coalesce(pl.b, 0.0) AS plan_baseline_qty, coalesce(pl.i, 0.0) AS plan_incremental_qty,
       coalesce(pl.v, 0.0) AS plan_incremental_value, coalesce(act.q, 0.0) AS actual_qty,
       coalesce(act.i, 0.0) AS actual_incremental_qty, coalesce(su.s, 0.0) AS support_cost
FROM pm LEFT JOIN pl USING (promo_id) LEFT JOIN act USING (promo_id) LEFT JOIN su USING (promo_id)
""")

DAILY_DIFFERENCE_SQL = """
WITH live AS (SELECT * FROM promo_products WHERE scenario_id IS NULL),
touched AS (SELECT DISTINCT promo_id, product_id FROM live
            WHERE STAMP >= CAST(DATE '{day}' AS TIMESTAMP) AND STAMP < CAST(DATE '{day}' AS TIMESTAMP) + INTERVAL 1 DAY),
v AS (SELECT t.promo_id, t.product_id,
        (SELECT CASE WHEN x.disabled = 1 OR x.plan_qty IS NULL THEN 0.0 ELSE x.plan_qty END FROM live x
         WHERE x.promo_id = t.promo_id AND x.product_id = t.product_id
           AND x.STAMP < CAST(DATE '{day}' AS TIMESTAMP) + INTERVAL 1 DAY
         ORDER BY x.STAMP DESC, x.plan_qty DESC NULLS LAST, x.disabled DESC NULLS LAST LIMIT 1) AS c,
        (SELECT CASE WHEN x.disabled = 1 OR x.plan_qty IS NULL THEN 0.0 ELSE x.plan_qty END FROM live x
         WHERE x.promo_id = t.promo_id AND x.product_id = t.product_id AND x.STAMP < CAST(DATE '{day}' AS TIMESTAMP)
         ORDER BY x.STAMP DESC, x.plan_qty DESC NULLS LAST, x.disabled DESC NULLS LAST LIMIT 1) AS p
      FROM touched t)
SELECT promo_id, product_id, coalesce(c, 0.0) AS current_qty, coalesce(p, 0.0) AS previous_qty,
       coalesce(c, 0.0) - coalesce(p, 0.0) AS difference
FROM v WHERE coalesce(c, 0.0) <> coalesce(p, 0.0)
"""

PROMO_ROI_SQL = f"""
WITH t AS ({PROMO_TOTALS_SQL})
SELECT promo_id, client_id, plan_incremental_value, support_cost,
       plan_incremental_value / nullif(support_cost, 0) AS roi,
       actual_incremental_qty * (plan_incremental_value / nullif(plan_incremental_qty, 0)) AS actual_incremental_value,
       actual_incremental_qty * (plan_incremental_value / nullif(plan_incremental_qty, 0)) / nullif(support_cost, 0) AS actual_roi
FROM t
"""

CLOSE_INCIDENTS_SQL = """
SELECT incident_id, client_id, promo_id, kind, created_ts,
       CASE WHEN processed_ts IS NULL AND created_ts <= TIMESTAMP '{ts}' THEN TIMESTAMP '{ts}' ELSE processed_ts END AS processed_ts
FROM incidents
"""

SELECTION_IDS_SUBQUERY = f"""
SELECT DISTINCT p.promo_id FROM ({CURRENT_PROMOS_SUBQUERY}) p
WHERE p.disabled = 0 AND p.client_id IS NOT NULL AND p.client_id IN (
  SELECT client_id FROM incidents
  WHERE created_ts <= TIMESTAMP '{{ts}}' AND (processed_ts IS NULL OR processed_ts > TIMESTAMP '{{ts}}'))
"""

BLOCKS_AFTER_TWO_RUNS_SQL = f"""
WITH s1 AS ({SELECTION_IDS_SUBQUERY.replace('{ts}', '{ts1}')}),
     s2 AS ({SELECTION_IDS_SUBQUERY.replace('{ts}', '{ts2}')})
SELECT promo_id, '{{h1}}' AS handler_id, TIMESTAMP '{{ts1}}' AS blocked_ts,
       CASE WHEN {{release}} THEN TIMESTAMP '{{ts3}}' END AS released_ts FROM s1
UNION ALL
SELECT promo_id, '{{h2}}', TIMESTAMP '{{ts2}}', CAST(NULL AS TIMESTAMP) FROM s2 WHERE promo_id NOT IN (SELECT promo_id FROM s1)
"""


def recalculation_nights_sql(nights: list[tuple[str, str, str | None]]) -> str:
    """What successive nights, each with its handler, time and error, make of the selected promotions."""
    parts, done, failed = [], [], []
    for n, (handler, ts, error) in enumerate(nights):
        closed = "".join(f" WHEN created_ts <= TIMESTAMP '{t}' THEN TIMESTAMP '{t}'" for t in done)
        processed = f"coalesce(processed_ts, CASE{closed} END)" if done else "processed_ts"
        parts.append(f"""sel{n} AS (SELECT p.promo_id, i.n FROM cur p JOIN (
  SELECT client_id, count(DISTINCT incident_id) AS n FROM incidents WHERE created_ts <= TIMESTAMP '{ts}'
    AND ({processed} IS NULL OR {processed} > TIMESTAMP '{ts}') GROUP BY client_id) i USING (client_id) WHERE p.disabled = 0)""")
        blocked = "".join(f" WHEN s.promo_id IN (SELECT promo_id FROM sel{k}) THEN '{nights[k][0]}'" for k in failed)
        parts.append(f"""night{n} AS (SELECT '{handler}' AS handler_id, s.promo_id, TIMESTAMP '{ts}' AS run_ts, s.n AS n_incidents,
  {f"CASE{blocked} ELSE '{handler}' END" if failed else f"'{handler}'"} AS blocked_by FROM sel{n} s)""")
        (failed if error else done).append(n if error else ts)
    union = " UNION ALL ".join(f"SELECT * FROM night{n}" for n in range(len(nights)))
    return f"""
WITH cur AS ({CURRENT_PROMOS_SUBQUERY}), base AS ({{base}}), {", ".join(parts)},
pairs AS (SELECT promo_id, product_id FROM ({CURRENT_PAIRS_SUBQUERY}) WHERE disabled = 0
          UNION SELECT promo_id, product_id FROM ({RESOLVE_PROMO_PRODUCTS_SQL}) WHERE is_new),
a AS (SELECT promo_id, product_id, client_id, start_ts, end_ts, uplift_pct FROM pairs JOIN cur USING (promo_id)
      WHERE disabled = 0 AND client_id IS NOT NULL),
bq AS ({BASELINE_IN_PERIOD_SUBQUERY}), pr AS ({PRICE_AT_START_SUBQUERY}),
sums AS (SELECT promo_id, count(*) AS n_products, sum(baseline_qty) AS baseline_qty,
                coalesce(sum(baseline_qty * uplift_pct / 100 * price), 0.0) AS incremental_value
         FROM a JOIN bq USING (promo_id, product_id) JOIN pr USING (promo_id, product_id) GROUP BY promo_id)
SELECT n.*, coalesce(n_products, 0) AS n_products, coalesce(baseline_qty, 0.0) AS baseline_qty,
       coalesce(incremental_value, 0.0) AS incremental_value
FROM ({union}) n LEFT JOIN sums USING (promo_id)
"""
