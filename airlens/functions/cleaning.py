"""Cleaning expressions applied on ingest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def tidy_place(col: Column | str) -> Column:
    """Trim outer white space, then upper-case the first letter and lower-case the rest.

    ``' kenya'``, ``'KENYA'`` and ``'Kenya'`` all become ``'Kenya'``.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.concat(F.upper(F.substr(trimmed, F.lit(1), F.lit(1))), F.lower(F.substr(trimmed, F.lit(2))))
