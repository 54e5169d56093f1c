"""Guarded ratios and file sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventsignals.functions._util import as_col


def rounded_ratio(numerator, denominator, places: int) -> Column:
    """``numerator / denominator`` as doubles, rounded half away from zero.

    The quotient is scaled, rounded to a whole number and scaled back, which
    rounds the double that was computed (``201 / 200`` is ``1.0`` at two
    places) instead of its decimal expansion.  NULL when the denominator is
    NULL or zero.
    """
    scale = float(10 ** places)
    quotient = F.try_divide(as_col(numerator).cast("double"), as_col(denominator).cast("double"))
    guarded = F.when(as_col(denominator) != 0, quotient)
    return F.round(guarded * F.lit(scale), 0) / F.lit(scale)


def size_bytes(token) -> Column:
    """A size token as a long, only when it is all ASCII digits."""
    t = as_col(token)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("long"))


def size_mb(nbytes, places: int = 2) -> Column:
    """Bytes as mebibytes, rounded half to even."""
    return F.bround(as_col(nbytes).cast("double") / F.lit(1024.0) / F.lit(1024.0), places)
