"""The source column catalog: snapshots, table selection, extract manifests and
type normalisation.

The catalog has one row per source column: schema_name, table_name,
field_name, position, field_type, size, is_null, update_date, scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tradelake.functions.decimals import wide_decimal_text
from tradelake.functions.offsets import repair_offset_timestamp, stamp_to_utc
from tradelake.functions.patterns import table_selected
from tradelake.functions.text import strip_newlines

SYSTEM_SCHEMA = "sys"
QC_COLUMN = "#QCCount"
CHANGE_STAMP = "STAMP"


def _not_system(catalog: DataFrame) -> Column:
    return ~F.col("schema_name").eqNullSafe(SYSTEM_SCHEMA)


def catalog_snapshot(catalog: DataFrame, run_date: str) -> DataFrame:
    """Every column outside the system schema, stamped with the run date."""
    return (catalog.where(_not_system(catalog))
            .withColumn("update_date", F.lit(run_date).cast("date"))
            .dropDuplicates())


CATALOG_SNAPSHOT_SQL = """
SELECT DISTINCT schema_name, table_name, field_name, position, field_type, size, is_null,
       DATE '{run_date}' AS update_date, scale
FROM catalog_columns WHERE schema_name IS DISTINCT FROM 'sys'
"""


def filter_tables(catalog: DataFrame, allow: str | None, deny: str | None, case_sensitive: bool = True) -> DataFrame:
    """Catalog rows of the tables kept by the allow and deny pattern lists."""
    return catalog.where(table_selected(F.col("schema_name"), F.col("table_name"), allow, deny, case_sensitive))


def filter_tables_sql(allow: str, deny: str) -> str:
    """DuckDB statement of ``filter_tables`` for the given lists (for tests)."""
    name = "(schema_name || '.' || table_name)"

    def ors(patterns: str) -> str:
        pieces = [p for p in patterns.split(";") if p]
        return " OR ".join(f"{name} LIKE '{p}'" for p in pieces)

    allow_sql = ors(allow) or "TRUE"
    deny_sql = ors(deny)
    where = f"({allow_sql})" + (f" AND NOT ({deny_sql})" if deny_sql else "")
    return f"SELECT * FROM catalog_columns WHERE {where}"


def extract_manifest(catalog: DataFrame, delta_tables: list[str] | None = None) -> DataFrame:
    """One extraction record per table outside the system schema.

    ``columns`` lists the table's fields by position, then ``#QCCount``. A
    table is DELTA when it has a field named exactly ``STAMP`` or is listed
    in ``delta_tables``, else FULL. The catalog rows may come in any order.
    """
    cols = (catalog.where(_not_system(catalog))
            .select("schema_name", "table_name", "position", "field_name")
            .dropDuplicates(["schema_name", "table_name", "position"]))
    listed = F.col("table_name").isin(list(delta_tables or [])) if delta_tables else F.lit(False)
    grouped = cols.groupBy("schema_name", "table_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "field_name"))).alias("_cols"),
        F.bool_or(F.col("field_name") == CHANGE_STAMP).alias("_stamped"),
        F.count(F.lit(1)).alias("n_columns"))
    return grouped.select(
        "schema_name", "table_name",
        F.when(F.col("_stamped") | listed, F.lit("DELTA")).otherwise(F.lit("FULL")).alias("method"),
        F.concat(F.transform("_cols", lambda c: c["field_name"]), F.array(F.lit(QC_COLUMN))).alias("columns"),
        F.col("n_columns").cast("int").alias("n_columns"))


EXTRACT_MANIFEST_SQL = """
WITH c AS (SELECT DISTINCT ON (schema_name, table_name, position) schema_name, table_name, position, field_name
           FROM catalog_columns WHERE schema_name IS DISTINCT FROM 'sys')
SELECT schema_name, table_name,
       CASE WHEN bool_or(field_name = 'STAMP') THEN 'DELTA' ELSE 'FULL' END AS method,
       list_append(list(field_name ORDER BY position), '#QCCount') AS columns,
       CAST(count(*) AS INTEGER) AS n_columns
FROM c GROUP BY schema_name, table_name
"""


# ------------------------------------------------------------ normalisation


@dataclass(frozen=True)
class ColumnRule:
    """How one catalogued column is treated on extraction."""

    name: str
    field_type: str
    size: int | None
    scale: int | None
    nullable: bool


def entity_rules(catalog: DataFrame, schema_name: str, table_name: str) -> list[ColumnRule]:
    """The catalog rows of one table, by position.

    This collects one table's column descriptions (a few hundred rows at
    most), never table data.
    """
    rows = (catalog.where((F.col("schema_name") == schema_name) & (F.col("table_name") == table_name))
            .dropDuplicates(["position"]).orderBy("position").collect())
    return [ColumnRule(r["field_name"], r["field_type"], r["size"], r["scale"], r["is_null"] != 0) for r in rows]


def normalized_column(rule: ColumnRule | None, name: str, data_type) -> Column:
    """A column under the extraction's type rules, matched on the exact type name.

    nvarchar loses CR and LF; numeric of precision 38 becomes plain text;
    datetimeoffset text becomes UTC for STAMP and is repaired otherwise.
    Every other column passes unchanged.
    """
    c = F.col(f"`{name}`")
    if rule is None:
        return c
    is_text = isinstance(data_type, StringType)
    if rule.field_type == "nvarchar" and is_text:
        return strip_newlines(c)
    if rule.field_type == "numeric" and rule.size == 38:
        return wide_decimal_text(c)
    if rule.field_type == "datetimeoffset" and is_text:
        return stamp_to_utc(c) if rule.name == CHANGE_STAMP else repair_offset_timestamp(c)
    return c


def normalize_columns(df: DataFrame, rules: list[ColumnRule]) -> DataFrame:
    """Apply the type rules of a table's catalog; names, order and rows are kept."""
    by_name = {r.name: r for r in rules}
    return df.select(*[normalized_column(by_name.get(f.name), f.name, f.dataType).alias(f.name)
                       for f in df.schema.fields])


def landed_schema(rules: list[ColumnRule], source: StructType | None = None) -> StructType:
    """Spark schema of a normalised extract, from the catalog types.

    Where the source schema is known, its types are used for passed-through
    columns; the rules fix the types they produce.
    """
    known = {f.name: f.dataType for f in (source.fields if source else [])}
    fields = []
    for r in rules:
        if r.field_type == "numeric" and r.size == 38:
            t = StringType()
        elif r.field_type == "datetimeoffset":
            t = TimestampNTZType()
        elif r.name in known:
            t = known[r.name]
        else:
            t = catalog_type(r)
        fields.append(StructField(r.name, t, True))
    return StructType(fields)


def catalog_type(r: ColumnRule) -> DataType:
    """The Spark type a source column type arrives as."""
    t = r.field_type
    if t == "bigint":
        return LongType()
    if t in ("int", "smallint", "tinyint"):
        return IntegerType()
    if t in ("float", "real"):
        return DoubleType()
    if t == "bit":
        return BooleanType()
    if t in ("numeric", "decimal"):
        return DecimalType(min(r.size or 38, 38), r.scale or 0)
    if t in ("datetime2", "datetime", "smalldatetime"):
        return TimestampNTZType()
    if t == "date":
        return DateType()
    return StringType()
