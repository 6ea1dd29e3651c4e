"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The CSV tokens that a pandas reader turns into a missing value by default.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Leading or trailing white space in the Unicode sense (tabs, no-break spaces, ...).
_OUTER_WS = r"(?U)^\s+|\s+$"


def null_tokens_to_null(col: Column) -> Column:
    """NULL when the value is exactly one of the NA tokens; otherwise unchanged."""
    return F.when(~col.isin(*NA_TOKENS), col)


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space from both ends (Spark's trim only strips spaces)."""
    return F.regexp_replace(col, _OUTER_WS, "")
