"""Actor identity: when an actor is present and its hashed key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventsignals.functions._util import as_col


def actor_present(code, name, country, type1) -> Column:
    """An actor exists when its code, name, country or first type is non-NULL.

    The second and third type codes alone do not make an actor.
    """
    return F.coalesce(as_col(code), as_col(name), as_col(country), as_col(type1)).isNotNull()


def actor_key(fields: Sequence) -> Column:
    """Lower-case hex MD5 of the six actor fields joined by ``|``.

    ``fields`` are code, name, country, type1, type2 and type3, already
    cleaned.  A NULL field counts as the empty string, so the key always keeps
    all five separators.  The key is NULL unless :func:`actor_present` holds.
    """
    cols = [as_col(f) for f in fields]
    if len(cols) != 6:
        raise ValueError("actor_key needs exactly six fields")
    joined = F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in cols])
    return F.when(actor_present(*cols[:4]), F.md5(joined))
