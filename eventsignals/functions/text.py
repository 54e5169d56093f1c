"""Text cleaning and lenient typing of raw feed fields.

Raw fields arrive as text.  A value that cannot be typed becomes NULL and the
row stays; typing never fails a load.  All functions are built-in Spark
expressions, ANSI-safe through the ``try_`` forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventsignals.functions._util import as_col

# Characters stripped from both ends of a text field: the ASCII space and the
# Unicode space separators U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F and
# U+3000.  Tabs and line breaks are kept.
TRIM_CHARS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def clean_text(c) -> Column:
    """Trim spaces (Unicode spaces included) from both ends; empty becomes NULL."""
    trimmed = F.btrim(as_col(c), F.lit(TRIM_CHARS))
    return F.nullif(trimmed, F.lit(""))


def lenient_int(c, type_name: str = "int") -> Column:
    """Cleaned text read as a decimal number, rounded half away from zero.

    ``'2.5'`` gives 3 and ``'1e2'`` gives 100.  Unparsable text and values out
    of the target type's range give NULL.
    """
    as_decimal = clean_text(c).try_cast("decimal(38,0)")
    return as_decimal.try_cast(type_name)


def lenient_double(c) -> Column:
    """Cleaned text read as a double; NULL when unparsable."""
    return clean_text(c).try_cast("double")


def parse_day(c, fmt: str = "yyyyMMdd") -> Column:
    """Cleaned compact day text as a date; NULL when it is not a real date."""
    return F.try_to_date(clean_text(c), fmt)


def parse_instant(c, fmt: str = "yyyyMMddHHmmss") -> Column:
    """Compact wall-clock text as ``timestamp_ntz``; NULL when unparsable.

    The guard validates with the lenient parser so ``to_timestamp_ntz`` only
    ever sees text it can parse; the result does not depend on the session
    time zone.
    """
    col = as_col(c)
    valid = F.try_to_timestamp(col, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(col, F.lit(fmt)))
