"""URL rules matched by hashed host and path expressions, in built-in Spark functions only.

Every URL is expanded into the expressions that a rule about it could have: its
host and parent domains, each with the beginnings of its path. Expressions meet
rules by a short hash prefix; a full digest then confirms the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.text import repeated

#: Hexadecimal digits of a digest that the join compares.
PREFIX = 8


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From after the host to the next ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id",
               url: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict`` of every URL.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's; of several, the
    longest wins, then the one that comes first in the alphabet, and ``block``
    before ``allow`` for the same one. Rules with a null are ignored. Without a
    fitting rule, ``rule`` is null and the verdict is ``default``. Null URLs
    and those without ``://`` have an empty host and path, which no rule fits.
    Every row gives one row; those alike in id, host and path are judged once.
    Columns other than the id and the URL are not read; an empty table gives no
    rows.

    Only path lengths and numbers of host labels that some rule has are
    expanded: at most one expression for each pair of them.
    """
    known = rules.select("host", "path", F.col("verdict").alias("rule_verdict")).dropna().filter("host <> ''")
    known = known.withColumn("digest", F.sha2(F.concat_ws("\n", "host", "path"), 256))
    shapes = known.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct().agg(
        F.collect_set("labels").alias("labels"), F.collect_set("chars").alias("chars")).first()
    # Rules that share a prefix stand in one row, so the join never adds rows.
    rule = F.struct((-F.length(F.concat("host", "path"))).alias("length"), F.concat("host", "path").alias("rule"),
                    (F.col("rule_verdict") != "block").alias("mild"), "rule_verdict", "digest")
    known = known.groupBy(F.substring("digest", 1, PREFIX).alias("prefix")).agg(F.collect_set(rule).alias("rules"))

    parts = pages.select(id_column, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    hosts = F.array(*(F.when(F.size(F.split("host", r"\.")) >= n, F.substring_index("host", ".", -n)) for n in sorted(shapes["labels"])))
    paths = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(shapes["chars"])))
    both = F.flatten(F.transform(F.array_compact(hosts), lambda h: F.transform(
        F.array_compact(paths), lambda p: F.sha2(F.concat_ws("\n", h, p), 256))))
    tried = parts.select("*", F.posexplode_outer(both).alias("place", "digest")).withColumn("prefix", F.substring("digest", 1, PREFIX))
    fitting = F.filter("rules", lambda r: r["digest"] == F.col("digest"))
    # Each input row has one first expression, or none at all.
    found = tried.join(known, "prefix", "left").groupBy(id_column, "host", "path").agg(
        F.min(F.array_min(fitting)).alias("best"), F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("__rows"))
    return repeated(found, "__rows").select(
        id_column, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))
