"""Scoping events to the lookup's countries.

Scope is where an event happened (its action location code), not who took
part.  The code is matched untrimmed and case-sensitively, so padded or
lower-case codes stay out of scope; NULL never matches.

The lookup lists countries, so it stays small however much event data arrives.
Spark knows its size in bytes and broadcasts it, and event rows are not
shuffled for scoping; a lookup above ``spark.sql.autoBroadcastJoinThreshold``
would be joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsignals.schema import SCOPE_KEY


def _scope_keys(lookup: DataFrame) -> DataFrame:
    return lookup.select(F.col("fips_code").alias("_scope_code"),
                         F.col("country_name").alias("_scope_country"))


def scope_events(feed: DataFrame, lookup: DataFrame, country_col: str = "sea_country_name",
                 key: str = SCOPE_KEY) -> DataFrame:
    """Keep events located in a lookup country and add that country's name."""
    keys = _scope_keys(lookup)
    joined = feed.join(keys, feed[key] == keys["_scope_code"], "inner")
    return joined.drop("_scope_code").withColumnRenamed("_scope_country", country_col)


def out_of_scope(feed: DataFrame, lookup: DataFrame, key: str = SCOPE_KEY) -> DataFrame:
    """Events with a non-NULL, non-empty location code that is not in the lookup."""
    keys = _scope_keys(lookup)
    filled = feed.filter(F.col(key).isNotNull() & (F.col(key) != ""))
    return filled.join(keys, filled[key] == keys["_scope_code"], "left_anti")


def mark_scope(feed: DataFrame, lookup: DataFrame, key: str = SCOPE_KEY) -> DataFrame:
    """All events, each with the matched country name (NULL when out of scope).

    Counting rows read and rows in scope from this keeps one scan.  The
    lookup's codes are made distinct first so a row is never counted twice.
    """
    keys = lookup.groupBy(F.col("fips_code").alias("_scope_code")).agg(
        F.min("country_name").alias("_scope_country"))
    joined = feed.join(keys, feed[key] == keys["_scope_code"], "left")
    return joined.drop("_scope_code")


def in_scope_flag() -> Column:
    """True for rows that :func:`mark_scope` matched."""
    return F.col("_scope_country").isNotNull()
