"""Column expressions: cleaning, lenient typing, calendar, keys and labels.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation; nothing runs in Python on the
executors.
"""

from eventsignals.functions.calendar import (
    calendar_parts, date_key, month_start, week_start,
)
from eventsignals.functions.files import file_time, glob_to_regex, landing_paths
from eventsignals.functions.keys import actor_key, actor_present
from eventsignals.functions.labels import (
    PUBLIC_SAFETY_ROOT_CODES, QUAD_CLASS_LABELS, actor_label, is_conflict,
    is_public_safety, quad_label, series_label,
)
from eventsignals.functions.numeric import rounded_ratio, size_bytes, size_mb
from eventsignals.functions.text import (
    TRIM_CHARS, clean_text, lenient_double, lenient_int, parse_day, parse_instant,
)

__all__ = [
    "PUBLIC_SAFETY_ROOT_CODES", "QUAD_CLASS_LABELS", "TRIM_CHARS", "actor_key",
    "actor_label", "actor_present", "calendar_parts", "clean_text", "date_key",
    "file_time", "glob_to_regex", "is_conflict", "is_public_safety",
    "landing_paths", "lenient_double", "lenient_int", "month_start",
    "parse_day", "parse_instant", "quad_label", "rounded_ratio",
    "series_label", "size_bytes", "size_mb", "week_start",
]
