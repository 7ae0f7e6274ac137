"""Allow and deny lists of table patterns, as the extraction is configured.

A list is one text of ``;``-separated LIKE patterns matched against the
whole ``schema.table`` name: ``%`` matches any run of characters, ``_`` any
one character, everything else itself. Empty pieces are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_patterns(patterns: str | None) -> list[str]:
    """The non-empty pieces of a ``;``-separated pattern list."""
    return [p for p in (patterns or "").split(";") if p != ""]


def _like(col: Column, pattern: str, case_sensitive: bool) -> Column:
    # The LIKE escape character is the backslash; a literal one in a
    # pattern must stand for itself.
    escaped = pattern.replace("\\", "\\\\")
    return col.like(escaped) if case_sensitive else col.ilike(escaped)


def matches_any(col: Column, patterns: str | None, case_sensitive: bool = True) -> Column | None:
    """True where ``col`` matches some pattern; None for an empty list."""
    pieces = split_patterns(patterns)
    if not pieces:
        return None
    return reduce(lambda a, b: a | b, [_like(col, p, case_sensitive) for p in pieces])


def table_selected(schema_col: Column, table_col: Column, allow: str | None, deny: str | None,
                   case_sensitive: bool = True) -> Column:
    """Keep a table when some allow pattern matches and no deny pattern does."""
    name = F.concat_ws(".", schema_col, table_col)
    allowed = matches_any(name, allow, case_sensitive)
    denied = matches_any(name, deny, case_sensitive)
    keep = F.lit(True) if allowed is None else F.coalesce(allowed, F.lit(False))
    if denied is not None:
        keep = keep & ~F.coalesce(denied, F.lit(False))
    return keep
