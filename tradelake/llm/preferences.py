"""Preference pairs formatted for training, in built-in Spark functions only.

Two conversations, one chosen and one rejected, share their first turns. Those
are rendered once as the prompt; what follows is rendered on either side as a
completion whose mask tells which characters the model should learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn begins and ends in the rendered text.
HEADER, FOOTER = "<|{role}|>\n", "\n<|end|>\n"


def _header(role: Column) -> Column:
    before, after = HEADER.split("{role}")
    return F.concat(F.lit(before), role, F.lit(after))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t["role"]), t["text"], F.lit(FOOTER))), "")


def _mask(turns: Column, learned: str) -> Column:
    """Character spans [start, end) of what ``learned`` says, its footer included, in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_header(turn["role"]))
        end = begin + F.length(turn["text"]) + F.lit(len(FOOTER))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == learned, F.concat(state["spans"], span)).otherwise(
            state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda s: s["spans"])


def format_preferences(turns: DataFrame, learned: str = "assistant", id_column: str = "pair_id") -> DataFrame:
    """One row for each pair: ``id, n_common, prompt, chosen, rejected, chosen_mask, rejected_mask``.

    ``turns`` has the id of a pair, ``side`` (``chosen`` or ``rejected``),
    ``turn``, ``role`` and ``text``. The prompt is the longest run of first
    turns that agree in role and text. Masks are character spans
    ``[start, end)`` of what the role ``learned`` says in a completion.

    Turns are ordered by number, then role and text; exact repeats count once.
    A null role is ``user`` and a null text is empty; rows without a side or
    with another one are ignored. If a side is missing its completion is empty
    and so is the prompt; identical sides have only a prompt. Other columns
    are not read; an empty table gives no rows.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def side(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("side") == name, turn)))).alias(name)

    pairs = turns.filter(F.col("side").isin("chosen", "rejected")).groupBy(id_column).agg(side("chosen"), side("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first = F.array_position(same, False)
    pairs = pairs.withColumn("n_common", F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int"))

    def rest(name: str) -> Column:
        return F.slice(F.col(name), F.col("n_common") + 1, F.greatest(F.size(name) - F.col("n_common"), F.lit(0)))

    return pairs.select(
        id_column, "n_common", _render(F.slice("chosen", F.lit(1), F.col("n_common"))).alias("prompt"),
        _render(rest("chosen")).alias("chosen"), _render(rest("rejected")).alias("rejected"),
        _mask(rest("chosen"), learned).alias("chosen_mask"), _mask(rest("rejected"), learned).alias("rejected_mask"))
