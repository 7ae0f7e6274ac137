"""Lossless U+0001-delimited text with a header, the raw-zone exchange format.

Spark's CSV defaults lose data: spaces are trimmed, an empty string
returns as null and an embedded line break splits the row. The options
here quote values that need it, double embedded quotes, mark null as
``\\N`` (so an empty string stays empty), keep white space, write
timestamps with microseconds and read values that span lines. Text that
starts with a backslash gets one more in front, so that the text ``\\N``
is not null.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

SEPARATOR = "\x01"
NULL_MARKER = "\\N"

_COMMON = {
    "sep": SEPARATOR,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_delimited(df: DataFrame, path: str, mode: str = "overwrite", files: int | None = None,
                    file_of: str | None = None) -> None:
    """Write ``df`` to the folder ``path`` as delimited parts with a header.

    With ``file_of``, all rows with the same value of that column go to one
    part, in the folder ``file_of=value``.
    """
    out = _texts(df, lambda c: F.concat(F.lit("\\"), c), file_of)
    out = out if files is None else out.repartition(files)
    out = out if file_of is None else out.repartition(file_of)
    # An empty string is written as a quoted empty value, unlike null.
    writer = out.write.mode(mode).options(**_COMMON).option("emptyValue", '""')
    (writer if file_of is None else writer.partitionBy(file_of)).csv(path)


def read_delimited(spark: SparkSession, path: str | list[str], schema: StructType | str,
                   multiline: bool = True, corrupt_column: str | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """Read delimited parts (a folder, a file or a glob) with an explicit schema.

    ``multiline`` keeps line breaks inside quoted values; it reads each file
    whole, so parts should stay modest in size. With ``corrupt_column`` the
    schema must hold that string column and rows that do not fit the
    schema land there instead of failing the read. ``extra`` are further
    columns, such as the path of a row's file.
    """
    reader = spark.read.options(**_COMMON).option("emptyValue", "").option("multiLine", "true" if multiline else "false")
    reader = reader.option("inferSchema", "false").option("enforceSchema", "false")
    if corrupt_column:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
        reader = reader.option("columnPruning", "false")  # a value that is not asked for can be unreadable too
    else:
        reader = reader.option("mode", "FAILFAST")
    return _texts(reader.schema(schema).csv(path), lambda c: F.substring(c, 2, 2**31 - 1), corrupt_column, extra=extra)


def source_file() -> Column:
    """The name of the file that a row was read from, as it is in its folder; Spark gives it URI-encoded."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def delimited_columns(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """The column names in the header of each delimited file, by file name; empty files are left out."""
    lines = spark.read.text(paths).where(F.col("value").rlike(r"[^\x00-\x20]")).select(
        source_file().alias("name"), "value",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    first = lines.groupBy("name").agg(F.min_by("value", "place").alias("header"))
    return {r["name"]: next(csv.reader([r["header"]], delimiter=SEPARATOR)) for r in first.collect()}


def _texts(df: DataFrame, change, *but: str | None, extra: Sequence[Column] = ()) -> DataFrame:
    """``df`` with text that starts with a backslash changed, in all columns but those named."""
    def column(name: str):
        c = F.col(f"`{name}`")
        return F.when(c.startswith("\\"), change(c)).otherwise(c).alias(name)

    return df.select(*(column(f.name) if f.dataType == StringType() and f.name not in but else F.col(f"`{f.name}`")
                       for f in df.schema.fields), *extra)
