"""All load dates of a raw extract read as one table, though its columns change over time."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from tradelake.sources import fs
from tradelake.sources.delimited import read_delimited, write_delimited

#: Whole numbers from the narrowest, with their most digits.
WHOLE = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


def land_with_columns(df: DataFrame, folder: str, load_date: str) -> None:
    """Land an extract as delimited text under its load date, with the names and types of its columns beside it."""
    write_delimited(df, f"{folder.rstrip('/')}/{load_date}/data")
    df.sparkSession.createDataFrame([(df.schema.json(),)], "columns string").coalesce(1).write.mode("overwrite").text(
        f"{folder.rstrip('/')}/{load_date}/columns")


def joined_type(a: DataType, b: DataType) -> DataType:
    """The narrowest type that holds every value of both unchanged; an error if there is none."""
    if a == b:
        return a
    if a in WHOLE and b in WHOLE:
        return max(a, b, key=WHOLE.__getitem__)
    exact = [DecimalType(WHOLE[t], 0) if t in WHOLE else t for t in (a, b)]
    if all(isinstance(t, DecimalType) for t in exact):
        scale = max(t.scale for t in exact)
        digits = max(t.precision - t.scale for t in exact) + scale
        if digits <= 38:
            return DecimalType(digits, scale)
    floats = {DoubleType(), FloatType(), IntegerType(), ShortType(), ByteType()}
    if {a, b} <= floats and {a, b} & {DoubleType(), FloatType()}:
        return FloatType() if {a, b} <= {FloatType(), ShortType(), ByteType()} else DoubleType()
    raise ValueError(f"{a.simpleString()} and {b.simpleString()} have no common type without loss")


def joined_schema(schemas: list[StructType]) -> StructType:
    """Every column of any schema, by name, each in a type that holds all its values."""
    out: dict[str, DataType] = {}
    for schema in schemas:
        for f in schema.fields:
            try:
                out[f.name] = joined_type(out.get(f.name, f.dataType), f.dataType)
            except ValueError as error:
                raise ValueError(f"column {f.name}: {error}") from None
    return reduce(lambda s, f: s.add(f[0], f[1]), out.items(), StructType())


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Everything landed under ``folder``, with its ``load_date``; a column that a load date lacks is null there.

    Load dates with the same columns are read together, so the plan grows with
    the changes of the columns, not with the nights.
    """
    by_columns: dict[str, list[str]] = {}
    for e in fs.list_dir(spark, folder):
        if e.is_dir:
            columns = spark.read.text(f"{e.path}/columns").first()[0]
            by_columns.setdefault(columns, []).append(f"{e.path}/data")
    if not by_columns:
        raise FileNotFoundError(f"nothing landed under {folder}")
    schemas = {c: StructType.fromJson(json.loads(c)) for c in by_columns}
    whole = joined_schema([schemas[c] for c in sorted(by_columns, key=lambda c: min(by_columns[c]))])
    day = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/data/[^/]+$", 1)).alias("load_date")
    parts = []
    for columns, paths in by_columns.items():
        own = set(schemas[columns].fieldNames())
        rows = read_delimited(spark, paths, schemas[columns], extra=[day])
        parts.append(rows.select("load_date", *(
            (F.col(f"`{f.name}`") if f.name in own else F.lit(None)).cast(f.dataType).alias(f.name) for f in whole.fields)))
    return reduce(DataFrame.unionAll, parts)
