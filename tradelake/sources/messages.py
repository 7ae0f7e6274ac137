"""Publishing records as JSON messages, and reading them back.

A message has the broker's layout: topic, partition, offset, timestamp,
key and value. Records become one message each: the record's id as a JSON
key and the whole record as a JSON object value. Production writes go to
a broker (``format("kafka")``); a file sink with the same columns serves
where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

from tradelake.functions.messages import json_time

def json_text(col: Column) -> Column:
    """The JSON text of a single value (a number stays a number, text is quoted)."""
    return F.regexp_extract(F.to_json(F.array(col)), r"^\[(.*)\]$", 1)


def _json_time_text(col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, with ``.ffffff`` only when the fraction is not zero."""
    base = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(col, "SSSSSS")
    return F.when(col.isNull(), F.lit(None)).when(micros == "000000", base).otherwise(
        F.concat(base, F.lit("."), micros))


def to_messages(df: DataFrame, key_col: str, topic: str) -> DataFrame:
    """One message per record: key the JSON of ``key_col``, value the record as JSON."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            c = _json_time_text(c)
        fields.append(c.alias(f.name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(F.lit(topic).alias("topic"), json_text(F.col(f"`{key_col}`")).alias("key"),
                     value.alias("value"))


def publish_messages(messages: DataFrame, sink: str, fmt: str = "parquet", options: dict | None = None,
                     batch_id: str | None = None) -> None:
    """Write messages to a broker or to a file sink with the broker's columns.

    For a file sink, ``batch_id`` names the batch's own folder, which a
    rerun of the same batch replaces, so it publishes nothing twice.
    """
    if fmt == "kafka":
        messages.select("topic", "key", "value").write.format("kafka").options(**(options or {})).save()
        return
    path = sink if batch_id is None else f"{sink.rstrip('/')}/batch={batch_id}"
    out = messages.withColumn("msg_ts", F.localtimestamp().cast("timestamp_ntz"))
    out.write.mode("overwrite").format(fmt).save(path)


def read_messages(spark: SparkSession, sink: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(sink)


def decode_value(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode JSON values into ``schema``; timestamps are read from their JSON text."""
    text_schema = StructType([
        StructField(f.name, StringType(), True) if isinstance(f.dataType, (TimestampNTZType, TimestampType)) else f
        for f in schema.fields])
    parsed = messages.withColumn("_v", F.from_json("value", text_schema))
    cols = []
    for f in schema.fields:
        c = F.col(f"_v.`{f.name}`")
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            c = json_time(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return parsed.select("key", *cols)


# Incidents published and decoded again: the rows themselves, keyed by their id's JSON text.
PUBLISH_INCIDENTS_SQL = "SELECT CAST(incident_id AS VARCHAR) AS key, * FROM incidents"
