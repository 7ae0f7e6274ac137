"""The weekly sell-in mart, of which a build remakes only the weeks that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.offsets import stamp_to_utc
from tradelake.plans.current import DELIVERY_KEY, stamp_sql
from tradelake.plans.marts import CLIENT_SELLIN_WEEKLY_SQL, client_sellin_weekly
from tradelake.sources.state import append_events, read_events

MART_SCHEMA = ("client_id bigint, product_id bigint, week_start date, lines bigint, qty double, value decimal(38,10), "
               "built_ts timestamp_ntz")
BUILD_SCHEMA = "built_ts timestamp_ntz"


def changed_weeks(deliveries: DataFrame, before: str, after: str) -> DataFrame:
    """The weeks in which a line counts, or counted, that became known or was corrected between two build times."""
    stamp, old, new = stamp_to_utc("STAMP"), F.lit(before).cast("timestamp_ntz"), F.lit(after).cast("timestamp_ntz")
    week = F.to_date(F.date_trunc("week", "ship_ts"))
    rows = deliveries.select(*DELIVERY_KEY, F.struct(stamp.alias("stamp"), "qty", week.alias("week")).alias("v")).where(F.col("v.stamp") <= new)
    known = rows.groupBy(*DELIVERY_KEY).agg(F.max(F.when(F.col("v.stamp") <= old, F.col("v"))).alias("a"), F.max("v").alias("b"))
    moved = known.where(F.col("a").isNull() | (F.col("a.stamp") < F.col("b.stamp")))
    return moved.select(F.explode(F.array_compact(F.array("a.week", "b.week"))).alias("week_start")).distinct()


def refresh_sellin_mart(spark: SparkSession, deliveries: DataFrame, ship_to_nodes: DataFrame, folder: str, at: str) -> None:
    """Bring the mart under ``folder`` up to what was known at ``at``.

    The first build makes every week. A later one, which finds the time of the
    build before in the folder, overwrites only the folders of changed weeks.
    A changed week that has no lines any more is kept as one row of 0 lines,
    which readers skip. A build that is repeated after a failure starts from
    the same earlier build again.
    """
    builds = read_events(spark, f"{folder}/builds", BUILD_SCHEMA)
    last = builds.where(F.col("built_ts") < F.lit(at).cast("timestamp_ntz")).agg(F.max("built_ts").cast("string")).first()[0]
    known = deliveries.where(stamp_to_utc("STAMP") <= F.lit(at).cast("timestamp_ntz"))
    mart = client_sellin_weekly(known, ship_to_nodes)
    if last:
        weeks = changed_weeks(deliveries, last, at)
        weeks.write.mode("overwrite").parquet(f"{folder}/changed/{at[:19].replace(':', '-').replace(' ', 'T')}")
        weeks = spark.read.parquet(f"{folder}/changed/{at[:19].replace(':', '-').replace(' ', 'T')}")
        mart = mart.join(weeks, "week_start", "left_semi").unionByName(
            weeks.withColumn("lines", F.lit(0).cast("long")), allowMissingColumns=True)
    mart.withColumn("built_ts", F.lit(at).cast("timestamp_ntz")).hint("rebalance", "week_start").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("week_start").parquet(f"{folder}/mart")
    append_events(spark.createDataFrame([(at,)], "t string").select(F.col("t").cast("timestamp_ntz").alias("built_ts")),
                  f"{folder}/builds", at[:19].replace(":", "-").replace(" ", "T"))


def read_sellin_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the latest build."""
    columns = [c.split()[0] for c in MART_SCHEMA.split(", ")]
    return spark.read.schema(MART_SCHEMA).parquet(f"{folder}/mart").where("lines > 0").select(*columns)


def sellin_mart_sql(times: list[str]) -> str:
    """The mart after builds at these times, with the time at which each week was last made."""
    stamp = stamp_sql('"STAMP"')
    latest = lambda t: (f"SELECT DISTINCT ON (delivery_id, line_no) delivery_id, line_no, CAST(date_trunc('week', ship_ts) AS DATE) AS w, "
                        f"{stamp} AS s FROM deliveries WHERE {stamp} <= TIMESTAMP '{t}' ORDER BY delivery_id, line_no, s DESC")
    made = []
    for before, t in zip(times, times[1:], strict=False):
        made.append(f"SELECT unnest([a.w, b.w]) AS w, TIMESTAMP '{t}' AS t FROM ({latest(t)}) b LEFT JOIN ({latest(before)}) a "
                    "USING (delivery_id, line_no) WHERE a.s IS NULL OR a.s < b.s")
    known = f"""(SELECT DISTINCT ON (delivery_id, line_no) * FROM deliveries WHERE {stamp} <= TIMESTAMP '{times[-1]}'
      ORDER BY delivery_id, line_no, {stamp} DESC)"""
    return f"""
SELECT m.*, coalesce((SELECT max(t) FROM ({" UNION ALL ".join(made)}) x WHERE x.w = m.week_start), TIMESTAMP '{times[0]}') AS built_ts
FROM ({CLIENT_SELLIN_WEEKLY_SQL.format(cur=known)}) m
"""
