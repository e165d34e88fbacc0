"""Column functions on status, tag and date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a value, tabs and Unicode spaces included.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Day-month-year with 1-2 digit day and month and a 4 digit year.
_DMY = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def strip_ws(col: Column) -> Column:
    """Remove white space at both ends; ``trim`` alone keeps tabs."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def parse_day_month_year(col: Column) -> Column:
    """Parse ``d-M-yyyy`` text into a date; impossible dates and other layouts give null."""
    return F.when(col.rlike(_DMY), F.try_to_date(col, "d-M-yyyy"))


def literal_map(mapping: dict) -> Column:
    """A literal ``MAP`` column from a Python dict."""
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def split_tags(col: Column, marker: str = "N,A") -> Column:
    """Split a comma-separated tag string.

    Null gives no tags; the whole string ``marker`` (after trimming) is one
    tag; otherwise split at commas, trim pieces and drop empty ones,
    keeping repeats and case.
    """
    stripped = strip_ws(col)
    pieces = F.filter(F.transform(F.split(stripped, ","), strip_ws), lambda p: p != "")
    return (F.when(col.isNull(), F.array().cast("array<string>"))
            .when(stripped == marker, F.array(F.lit(marker)))
            .otherwise(pieces))
