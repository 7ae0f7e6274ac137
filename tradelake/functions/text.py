"""Text cleaning applied by the extraction and the master-data marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends by ``trim_space``: ASCII white space
# (space, tab, line feed, vertical tab, form feed, carriage return) and the
# no-break space U+00A0.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r\u00A0]+|[ \t\n\x0B\f\r\u00A0]+$"


def strip_newlines(col: Column | str) -> Column:
    """Delete every CR and LF, putting nothing in their place; null stays null."""
    return F.translate(F.col(col) if isinstance(col, str) else col, "\r\n", "")


def trim_space(col: Column | str) -> Column:
    """Remove white space at both ends, keeping inner spacing and case."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def brand_key(col: Column | str) -> Column:
    """Brand as compared by promotion rules: trimmed and lower-cased."""
    return F.lower(trim_space(col))
