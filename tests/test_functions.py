"""Scalar rules of the extraction: newline stripping, wide decimals, offset stamps, patterns."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tradelake.functions.decimals import wide_decimal_text
from tradelake.functions.offsets import repair_offset_timestamp, stamp_to_utc
from tradelake.functions.patterns import split_patterns, table_selected
from tradelake.functions.text import brand_key, strip_newlines, trim_space

OFFSET_CASES = [
    ("2022-07-25 10:00:00 +03:00", dt.datetime(2022, 7, 25, 7), dt.datetime(2022, 7, 25, 7)),
    ("2022-07-25 10:00:00 -05:00", dt.datetime(2022, 7, 25, 7), dt.datetime(2022, 7, 25, 15)),
    ("2022-07-25 10:00:00.1234567 -00:30", dt.datetime(2022, 7, 25, 7, 0, 0, 123456),
     dt.datetime(2022, 7, 25, 10, 30, 0, 123456)),
    ("0001-01-01 00:00:00 +00:00", dt.datetime(1900, 1, 1), dt.datetime(1, 1, 1)),
    ("0001-01-01 00:00:00 -05:00", dt.datetime(1899, 12, 31, 21), dt.datetime(1, 1, 1, 5)),
    ("1896-02-29 12:00:00 +03:00", dt.datetime(1900, 2, 28, 12), dt.datetime(1896, 2, 29, 9)),
    ("1900-01-01 01:00:00 +03:00", dt.datetime(1899, 12, 31, 22), dt.datetime(1899, 12, 31, 22)),
    ("2023-03-01 08:15:30.0000001 +05:30", dt.datetime(2023, 3, 1, 2, 45, 30), dt.datetime(2023, 3, 1, 2, 45, 30)),
    (None, None, None),
]


def test_offset_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in OFFSET_CASES], "s string")
    got = {r["s"]: (r["f3"], r["f4"]) for r in df.select(
        "s", repair_offset_timestamp("s").alias("f3"), stamp_to_utc("s").alias("f4")).collect()}
    for text, f3, f4 in OFFSET_CASES:
        assert got[text] == (f3, f4), text


def test_same_instant_other_offsets_agree(spark):
    df = spark.createDataFrame([("2022-07-25 10:00:00.0000000 +03:00",), ("2022-07-25 06:30:00.0000000 -00:30",)], "s string")
    assert len({r[0] for r in df.select(stamp_to_utc("s")).collect()}) == 1


def test_unreadable_offset_text_is_null(spark):
    df = spark.createDataFrame([("junk",), ("2022-13-45 10:00:00 +03:00",)], "s string")
    assert all(r[0] is None for r in df.select(stamp_to_utc("s")).collect())


def test_strip_newlines(spark):
    df = spark.createDataFrame([("a\r\nb",), ("\tx\t",), (None,), ("\r\n",), (" ä  😀",)], "s string")
    out = [r[0] for r in df.select(strip_newlines("s")).collect()]
    assert out == ["ab", "\tx\t", None, "", " ä  😀"]
    twice = [r[0] for r in df.select(strip_newlines(strip_newlines("s"))).collect()]
    assert twice == out


def test_trim_and_brand_key(spark):
    df = spark.createDataFrame([("  Norvik \t",), ("NORVIK ",), (None,), ("Rusk & Co",)], "s string")
    rows = df.select(trim_space("s").alias("t"), brand_key("s").alias("k")).collect()
    assert [r["t"] for r in rows] == ["Norvik", "NORVIK", None, "Rusk & Co"]
    assert [r["k"] for r in rows] == ["norvik", "norvik", None, "rusk & co"]


def test_wide_decimal_text(spark):
    df = spark.createDataFrame([(decimal.Decimal("0.00000001"),), (decimal.Decimal("-12345678901234567890.5"),),
                                (None,)], "d decimal(38,10)")
    out = [r[0] for r in df.select(wide_decimal_text("d")).collect()]
    assert out == ["0.0000000100", "-12345678901234567890.5000000000", None]
    neg = spark.createDataFrame([(decimal.Decimal("-0." + "9" * 38),)], "d decimal(38,38)")
    text = neg.select(wide_decimal_text("d")).first()[0]
    assert len(text) == 41 and decimal.Decimal(text) == decimal.Decimal("-0." + "9" * 38)


def test_patterns(spark):
    assert split_patterns("a;;b;") == ["a", "b"]
    df = spark.createDataFrame([("dbo", "aXb"), ("dbo", "ab"), ("stage", "aXb"), ("dbo", "AXB")], "s string, t string")

    def kept(allow, deny):
        return sorted((r["s"], r["t"]) for r in df.where(table_selected(F.col("s"), F.col("t"), allow, deny)).collect())

    assert kept("dbo.a_b", "") == [("dbo", "aXb")]
    assert kept("", "") == sorted(df.collect())
    assert kept("%", "stage.%") == [("dbo", "AXB"), ("dbo", "aXb"), ("dbo", "ab")]
    assert kept("dbo.%", "dbo.a%") == [("dbo", "AXB")]
