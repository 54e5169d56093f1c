"""Event classification and display labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventsignals.functions._util import as_col

# Quad class number to its name; any other value is 'Unknown'.
QUAD_CLASS_LABELS: dict[int, str] = {
    1: "Verbal Cooperation",
    2: "Material Cooperation",
    3: "Verbal Conflict",
    4: "Material Conflict",
}
UNKNOWN = "Unknown"

# Root codes treated as public-safety signals: protest, coerce, assault,
# fight and unconventional mass violence.
PUBLIC_SAFETY_ROOT_CODES: tuple[str, ...] = ("14", "17", "18", "19", "20")

# Quad classes that count as conflict.
CONFLICT_QUAD_CLASSES: tuple[int, ...] = (3, 4)


def quad_label(quad) -> Column:
    """Name of the quad class; ``'Unknown'`` for anything else, NULL included."""
    q = as_col(quad)
    expr = None
    for number, label in QUAD_CLASS_LABELS.items():
        expr = (F.when(q == number, label) if expr is None
                else expr.when(q == number, label))
    return expr.otherwise(UNKNOWN)


def is_conflict(quad) -> Column:
    """Quad class 3 or 4; false for NULL."""
    return F.coalesce(as_col(quad).isin(*CONFLICT_QUAD_CLASSES), F.lit(False))


def is_public_safety(root, codes: Iterable[str] = PUBLIC_SAFETY_ROOT_CODES) -> Column:
    """Root code text in the public-safety set; false for NULL."""
    return F.coalesce(as_col(root).isin(*list(codes)), F.lit(False))


def actor_label(name, code, country) -> Column:
    """First non-NULL of actor name, code and country, else ``'Unknown'``."""
    return F.coalesce(as_col(name), as_col(code), as_col(country), F.lit(UNKNOWN))


def series_label(country, item) -> Column:
    """``'<country> | <item>'`` for chart series."""
    return F.concat(as_col(country), F.lit(" | "), as_col(item))
