"""File names of the feed: publication time, landing paths and name globs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventsignals.functions._util import as_col


def base_name(path) -> Column:
    """The last ``/``-separated segment of a path or URL."""
    return F.substring_index(as_col(path), "/", -1)


def file_time(name, suffix: str) -> Column:
    """The 14 digits right before ``suffix`` as a UTC instant.

    NULL when the name does not end with ``suffix`` after 14 digits or the
    digits are not a real time.  Parsing carries an explicit UTC offset, so
    the instant does not depend on the session time zone.
    """
    pattern = r"([0-9]{14})" + re.escape(suffix) + "$"
    digits = F.regexp_extract(as_col(name), pattern, 1)
    return F.when(
        digits != "",
        F.try_to_timestamp(F.concat(digits, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")),
    )


def landing_paths(root: str, filename) -> dict[str, Column]:
    """Where a listed archive and its extracted file land under ``root``.

    The extracted name is the archive name with the literal ``.zip`` removed.
    """
    name = as_col(filename)
    root = root.rstrip("/")
    csv_name = F.replace(name, F.lit(".zip"), F.lit(""))
    return {
        "zip_local_path": F.concat(F.lit(root + "/zip/"), name),
        "csv_filename": csv_name,
        "csv_local_path": F.concat(F.lit(root + "/csv/"), csv_name),
    }


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob (``*``, ``?``, ``[...]``) into an anchored Java regex."""
    out = []
    i = 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            end = glob.find("]", i + 1)
            if end == -1:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1:end]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"
