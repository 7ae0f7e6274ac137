"""Load audits, bookmarks, the error log and retention.

Extraction results arrive on the message bus: each ``extract-result``
message carries a run id as its JSON key and, as its value, the JSON
results of several entities joined by ``|``. From them come the entity
audit (one row per run and manifest entity), the run audit and the
bookmark of each extraction job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.messages import json_string, parse_file_message
from tradelake.operators.sequence import with_sequence

EXTRACT_TOPIC = "extract-result"
STATUS_TOPIC = "file-status"

PROCESS, COMPLETE, FAILURE = "PROCESS", "COMPLETE", "FAILURE"

# The entities the nightly extraction lands from schema dbo.
MANIFEST_SCHEMA = "dbo"
MANIFEST_ENTITIES = ["promos", "deliveries", "materials", "incidents", "order_lines"]

ENTITY_AUDIT_SCHEMA = ("run_id string, schema_name string, entity_name string, status string, "
                       "duration_ms bigint, results bigint")


def distinct_messages(bus: DataFrame, topics: list[str]) -> DataFrame:
    """Messages of ``topics``, a redelivery (same topic, partition, offset) once."""
    return bus.where(F.col("topic").isin(topics)).dropDuplicates(["topic", "partition", "offset"])


def flatten_results(bus: DataFrame) -> DataFrame:
    """One row per non-empty ``|``-separated piece of each extraction result message."""
    msgs = distinct_messages(bus, [EXTRACT_TOPIC])
    pieces = F.filter(F.split(F.col("value"), r"\|"), lambda p: p != "")
    exploded = msgs.select("partition", "offset", json_string("key").alias("run_id"),
                           F.posexplode(pieces).alias("_pos", "piece"))

    def typed(name: str, kind: str) -> F.Column:
        """A field, if its JSON value is of this type."""
        own = F.schema_of_variant(F.try_variant_get("_v", f"$.{name}", "variant")) == kind.upper()
        return F.when(own, F.try_variant_get("_v", f"$.{name}", kind)).alias(name)

    s = exploded.withColumn("_v", F.try_parse_json("piece")).withColumn("_r", F.struct(
        typed("Schema", "string"), typed("EntityName", "string"), typed("Result", "boolean"), typed("Duration", "string")))
    ok = (F.col("_r.Schema").isNotNull() & F.col("_r.EntityName").isNotNull()
          & F.col("_r.Result").isNotNull() & F.coalesce(F.col("_r.Duration").rlike("^[0-9]+$"), F.lit(False)))
    return s.select(
        "partition", "offset", (F.col("_pos") + 1).cast("int").alias("piece_no"), "run_id",
        F.when(ok, F.col("_r.Schema")).alias("schema_name"),
        F.when(ok, F.col("_r.EntityName")).alias("entity_name"),
        F.when(ok, F.col("_r.Result")).alias("result"),
        F.when(ok, F.col("_r.Duration").try_cast("bigint")).alias("duration_ms"),
        ok.alias("parsed"),
    )


FLATTEN_RESULTS_SQL = """
WITH m AS (SELECT DISTINCT ON (partition, "offset") * FROM bus_messages WHERE topic = 'extract-result'),
p AS (SELECT partition, "offset", json_extract_string(key, '$') AS run_id,
             list_filter(string_split(value, '|'), lambda x: x <> '') AS pieces FROM m WHERE value IS NOT NULL),
e AS (SELECT partition, "offset", run_id, unnest(pieces) AS piece, unnest(generate_series(1, len(pieces))) AS piece_no FROM p),
j AS (SELECT * EXCLUDE (piece), CASE WHEN json_valid(piece) THEN piece END AS piece FROM e),
c AS (SELECT *, coalesce(json_type(piece) = 'OBJECT'
        AND json_type(piece, '$.Schema') = 'VARCHAR' AND json_type(piece, '$.EntityName') = 'VARCHAR'
        AND json_type(piece, '$.Result') = 'BOOLEAN' AND json_type(piece, '$.Duration') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(piece, '$.Duration'), '[0-9]+'), false) AS ok FROM j)
SELECT partition, "offset", CAST(piece_no AS INTEGER) AS piece_no, run_id,
       CASE WHEN ok THEN json_extract_string(piece, '$.Schema') END AS schema_name,
       CASE WHEN ok THEN json_extract_string(piece, '$.EntityName') END AS entity_name,
       CASE WHEN ok THEN CAST(json_extract(piece, '$.Result') AS BOOLEAN) END AS result,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(piece, '$.Duration') AS BIGINT) END AS duration_ms,
       ok AS parsed
FROM c
"""


def manifest_entities(catalog: DataFrame, schema_name: str = MANIFEST_SCHEMA,
                      names: list[str] | None = None) -> list[tuple[str, str]]:
    """(schema, table) of the catalogued tables the extraction lands.

    The list is bounded by ``names``; only table names leave the cluster.
    """
    wanted = names or MANIFEST_ENTITIES
    rows = (catalog.where((F.col("schema_name") == schema_name) & F.col("table_name").isin(wanted))
            .select("schema_name", "table_name").distinct().collect())
    return sorted((r["schema_name"], r["table_name"]) for r in rows)


def run_ids(bus: DataFrame) -> DataFrame:
    """Every run id seen on the extraction result topic."""
    return (bus.where(F.col("topic") == EXTRACT_TOPIC).select(json_string("key").alias("run_id"))
            .where(F.col("run_id").isNotNull()).distinct())


def audit_entities(results: DataFrame, runs: DataFrame, manifest: list[tuple[str, str]]) -> DataFrame:
    """One audit row per (run, manifest entity).

    PROCESS with duration 0 until a parsed result matches on schema and
    entity; then FAILURE when any matched result is false, else COMPLETE,
    with the largest matched duration.
    """
    entities = F.array(*[F.struct(F.lit(s).alias("schema_name"), F.lit(t).alias("entity_name"))
                         for s, t in manifest]) if manifest else F.array().cast(
        "array<struct<schema_name:string,entity_name:string>>")
    grid = runs.select("run_id", F.explode(entities).alias("_e")).select(
        "run_id", "_e.schema_name", "_e.entity_name")
    matched = (results.where(F.col("parsed"))
               .groupBy("run_id", "schema_name", "entity_name")
               .agg(F.count(F.lit(1)).alias("results"), F.max("duration_ms").alias("_dur"),
                    F.bool_or(~F.col("result")).alias("_failed")))
    j = grid.join(matched, ["run_id", "schema_name", "entity_name"], "left")
    return j.select(
        "run_id", "schema_name", "entity_name",
        F.when(F.col("results").isNull(), F.lit(PROCESS)).when(F.col("_failed"), F.lit(FAILURE))
        .otherwise(F.lit(COMPLETE)).alias("status"),
        F.coalesce("_dur", F.lit(0)).cast("long").alias("duration_ms"),
        F.coalesce("results", F.lit(0)).cast("long").alias("results"))


AUDIT_ENTITIES_SQL = f"""
WITH f AS ({FLATTEN_RESULTS_SQL}),
runs AS (SELECT DISTINCT json_extract_string(key, '$') AS run_id FROM bus_messages WHERE topic = 'extract-result'),
man AS (SELECT DISTINCT schema_name, table_name AS entity_name FROM catalog_columns
        WHERE schema_name = 'dbo' AND table_name IN ('promos', 'deliveries', 'materials', 'incidents', 'order_lines')),
mt AS (SELECT run_id, schema_name, entity_name, count(*) AS n, max(duration_ms) AS d, bool_or(NOT result) AS bad
       FROM f WHERE parsed GROUP BY ALL)
SELECT r.run_id, m.schema_name, m.entity_name,
       CASE WHEN mt.n IS NULL THEN 'PROCESS' WHEN mt.bad THEN 'FAILURE' ELSE 'COMPLETE' END AS status,
       coalesce(mt.d, 0) AS duration_ms, coalesce(mt.n, 0) AS results
FROM runs r CROSS JOIN man m
LEFT JOIN mt ON mt.run_id = r.run_id AND mt.schema_name = m.schema_name AND mt.entity_name = m.entity_name
"""


def audit_runs(entity_audit: DataFrame, bus: DataFrame) -> DataFrame:
    """One row per run: COMPLETE only if every manifest entity completed.

    An entity still in PROCESS (no result) fails the run. Start and end are
    the earliest and latest message times of the run's result messages.
    """
    times = (bus.where(F.col("topic") == EXTRACT_TOPIC).select(json_string("key").alias("run_id"), "msg_ts")
             .where(F.col("run_id").isNotNull())
             .groupBy("run_id").agg(F.min("msg_ts").alias("start_ts"), F.max("msg_ts").alias("end_ts")))
    counts = entity_audit.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.count_if(F.col("status").isin(FAILURE, PROCESS)).alias("n_failed"))
    j = times.join(counts, "run_id", "left").select(
        "run_id", F.coalesce("n_entities", F.lit(0)).cast("long").alias("n_entities"),
        F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed"), "start_ts", "end_ts")
    return j.select("run_id", F.when(F.col("n_failed") == 0, F.lit(COMPLETE)).otherwise(F.lit(FAILURE)).alias("status"),
                    "n_entities", "n_failed", "start_ts", "end_ts")


AUDIT_RUNS_SQL = f"""
WITH a AS ({AUDIT_ENTITIES_SQL}),
t AS (SELECT json_extract_string(key, '$') AS run_id, min(msg_ts) AS s, max(msg_ts) AS e
      FROM bus_messages WHERE topic = 'extract-result' GROUP BY 1),
c AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE status IN ('FAILURE', 'PROCESS')) AS f FROM a GROUP BY 1)
SELECT t.run_id, CASE WHEN coalesce(c.f, 0) = 0 THEN 'COMPLETE' ELSE 'FAILURE' END AS status,
       coalesce(c.n, 0) AS n_entities, coalesce(c.f, 0) AS n_failed, t.s AS start_ts, t.e AS end_ts
FROM t LEFT JOIN c USING (run_id)
"""

BOOKMARK_SCHEMA = "job string, source string, bookmark timestamp_ntz, last_run_id string"


def advance_bookmark(state: DataFrame, runs: DataFrame, job: str, source: str, initial: str) -> DataFrame:
    """The state table with the bookmark of (job, source) moved forward.

    The bookmark moves to the latest logical time (start) of a COMPLETE
    run, ties to the smallest run id; it never moves backwards and a failed
    run never moves it. Other (job, source) rows are untouched.
    """
    complete = runs.where(F.col("status") == COMPLETE)
    latest = complete.agg(F.max("start_ts").alias("_t"))
    best = (complete.join(latest, F.col("start_ts") == F.col("_t"))
            .agg(F.max("_t").alias("_t"), F.min("run_id").alias("_run")))
    prior = state.where((F.col("job") == job) & (F.col("source") == source)).agg(F.max("bookmark").alias("_prior"))
    b0 = F.greatest(F.lit(initial).cast("timestamp_ntz"), F.col("_prior"))
    moved = F.col("_t").isNotNull() & (F.col("_t") > b0)
    # Both sides are single-row aggregates, joined on a constant key.
    row = best.withColumn("_k", F.lit(1)).join(prior.withColumn("_k", F.lit(1)), "_k").select(
        F.lit(job).alias("job"), F.lit(source).alias("source"),
        F.when(moved, F.col("_t")).otherwise(b0).alias("bookmark"),
        F.when(moved, F.col("_run")).alias("last_run_id"))
    if "last_run_id" in state.columns:
        kept_id = state.where((F.col("job") == job) & (F.col("source") == source)).select(
            F.col("last_run_id").alias("_kept"), F.col("bookmark").alias("_kb"))
        row = row.join(kept_id, F.col("bookmark") == F.col("_kb"), "left").select(
            "job", "source", "bookmark", F.coalesce("last_run_id", "_kept").alias("last_run_id"))
    others = state.where(~((F.col("job") == job) & (F.col("source") == source)))
    return others.unionByName(row.select("job", "source", "bookmark", "last_run_id"))


ADVANCE_BOOKMARK_SQL = f"""
WITH r AS ({AUDIT_RUNS_SQL}),
m AS (SELECT max(start_ts) AS t FROM r WHERE status = 'COMPLETE'),
b AS (SELECT m.t, (SELECT min(run_id) FROM r WHERE status = 'COMPLETE' AND start_ts = m.t) AS run FROM m)
SELECT '{{job}}' AS job, '{{source}}' AS source,
       CASE WHEN b.t > TIMESTAMP '{{initial}}' THEN b.t ELSE TIMESTAMP '{{initial}}' END AS bookmark,
       CASE WHEN b.t > TIMESTAMP '{{initial}}' THEN b.run END AS last_run_id
FROM b
"""


def error_messages(bus: DataFrame) -> DataFrame:
    """Failed file-status messages (value a JSON object with Success false), every delivery."""
    s = bus.where(F.col("topic") == STATUS_TOPIC).withColumn("_m", parse_file_message("value"))
    return s.where(F.col("_m.Success") == F.lit(False)).drop("_m")


def error_log_rows(bus: DataFrame, run_id: str) -> DataFrame:
    """Log rows ``[ERROR]: <value>`` numbered from 1 in (partition, offset) order."""
    rows = error_messages(bus).select("partition", "offset",
                                      F.concat(F.lit("[ERROR]: "), F.col("value")).alias("log_message"))
    numbered = with_sequence(rows, [F.col("partition"), F.col("offset")], "seq")
    return numbered.select(F.lit(run_id).alias("run_id"), "seq", "log_message")


APPEND_ERROR_LOG_SQL = """
SELECT '{run_id}' AS run_id, row_number() OVER (ORDER BY partition, "offset") AS seq,
       '[ERROR]: ' || value AS log_message
FROM bus_messages
WHERE topic = 'file-status' AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.Success') = 'BOOLEAN' AND NOT CAST(json_extract(value, '$.Success') AS BOOLEAN)
"""


def retained(df: DataFrame, ts_col: str, as_of: str, keep_days: int) -> DataFrame:
    """Rows whose age in calendar days (date of ``ts_col`` to ``as_of``) is at most ``keep_days``.

    Rows dated after ``as_of`` have a negative age and are kept.
    """
    age = F.date_diff(F.lit(as_of).cast("date"), F.to_date(F.col(ts_col)))
    return df.where(age <= keep_days)


APPLY_RETENTION_SQL = """
SELECT topic, partition, "offset", msg_ts, key, value FROM bus_messages
WHERE date_diff('day', CAST(msg_ts AS DATE), DATE '{as_of}') <= {keep_days}
"""
