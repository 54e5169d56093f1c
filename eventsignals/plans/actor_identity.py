"""One identity for each actor, whatever spellings, codes and partial records the feed uses for it.

The feed describes an actor by a name, a code (a country followed by roles of
three letters each) and the code's parts.  Records are compared by their words,
country and roles:

* Names with the same words in any order, or one letter apart, are one actor
  where country and roles agree.
* A record that lacks its name, its country or some of its roles joins the
  actor that has everything it has, if there is just one.

Only records that share a key are compared.  Names one letter apart share what
is left of them without one letter, and few names can: so no pairs are formed
within a large group, and a name used in every country (``POLICE``) links nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsignals.functions.keys import actor_key, actor_present
from eventsignals.operators.components import linked_groups
from eventsignals.plans.star import ACTOR_FIELDS, stack_actors

#: Names shorter than this must agree in every letter.
MIN_LETTERS = 6

IDENTITY_COLUMNS: tuple[str, ...] = (
    "actor_key", *(f"actor_{field}" for field in ACTOR_FIELDS), "actor_event_signal_count",
    "identity_key", "identity_name", "identity_code", "identity_record_count", "identity_event_signal_count",
)


def observed_actors(staged: DataFrame) -> DataFrame:
    """The distinct actors of both roles, with the number of events each takes part in."""
    fields = [f"actor_{field}" for field in ACTOR_FIELDS]
    actors = stack_actors(staged).where(actor_present(*fields[:4])).groupBy(*fields).agg(
        F.count("*").alias("actor_event_signal_count"))
    return actors.withColumn("actor_key", actor_key(fields))


def _described(actors: DataFrame) -> DataFrame:
    """Each record's name in plain letters, its country, and its roles as one text.

    A code without a country column still names its country when other records use it as one.
    """
    countries = actors.select(F.upper("actor_country_code").alias("_country")).where(
        F.col("_country").isNotNull()).distinct()
    part = F.upper(F.substring("actor_code", 1, 3))
    parts = actors.join(countries, part == F.col("_country"), "left")
    types = F.array(*(F.upper(f"actor_type{n}_code") for n in (1, 2, 3)))
    country = F.coalesce(F.upper("actor_country_code"), F.col("_country"), F.lit(""))
    roles = F.array_remove(F.array_distinct(F.array_compact(F.concat(
        F.coalesce(F.regexp_extract_all(F.upper("actor_code"), F.lit("(.{1,3})"), 1), F.array().cast("array<string>")),
        types))), country)
    name = F.trim(F.regexp_replace(F.lower("actor_name"), r"[^\p{L}\p{M}\p{N}]+", " "))
    return parts.select(
        "actor_key", "actor_event_signal_count", F.coalesce(name, F.lit("")).alias("name"), country.alias("country"),
        F.array_join(F.array_sort(roles), " ").alias("roles"), F.coalesce(F.get(roles, 0), F.lit("")).alias("first_role"),
    ).withColumn("words", F.array_join(F.array_sort(F.split("name", " ")), " "))


def _spelling_links(records: DataFrame) -> DataFrame:
    """Links between records of one country and role set whose names differ in order or by one letter."""
    names = records.where(F.col("name") != "").groupBy("name", "words", "country", "roles").agg(
        F.min("actor_key").alias("node"))
    rest = F.transform(F.sequence(F.lit(0), F.length("name")), lambda cut: F.concat(
        F.substring("name", F.lit(1), cut), F.substring("name", cut + 2, F.length("name"))))
    keys = F.when(F.length("name") >= MIN_LETTERS - 1, rest).otherwise(F.array().cast("array<string>"))
    keyed = names.withColumn("rest", F.explode(F.array_distinct(F.concat(F.array("words"), keys))))
    other = keyed.select("country", "roles", "rest", F.col("name").alias("other_name"),
                         F.col("words").alias("other_words"), F.col("node").alias("other"))
    digits = lambda column: F.regexp_replace(column, r"\P{N}+", " ")
    near = ((F.levenshtein("name", "other_name") <= 1) & (digits("name") == digits("other_name"))
            & (F.greatest(F.length("name"), F.length("other_name")) >= MIN_LETTERS))
    return keyed.join(other, ["country", "roles", "rest"]).where(
        (F.col("node") < F.col("other")) & ((F.col("words") == F.col("other_words")) | near)).select("node", "other")


def _same_records(records: DataFrame) -> DataFrame:
    """Links from records that agree in name, country and roles to the first of them."""
    first = records.groupBy("name", "country", "roles").agg(F.min("actor_key").alias("node"))
    return records.join(first, ["name", "country", "roles"]).select("node", F.col("actor_key").alias("other"))


def _partial_links(records: DataFrame, lacking: list[tuple[Column, tuple[Column, Column, Column]]]) -> DataFrame:
    """Links from partial records to the only identity that has all they have.

    Each entry of ``lacking`` says which records can be described by less, and how.
    """
    less = F.array_compact(F.array(*(
        F.when(applies, F.struct(*(column.alias(name) for column, name in zip(left, ("words", "country", "roles")))))
        for applies, left in lacking)))
    whole = records.select("identity", F.inline(less)).groupBy("words", "country", "roles").agg(
        F.min("identity").alias("node"), F.max("identity").alias("_last"))
    partial = records.groupBy("words", "country", "roles").agg(F.min("identity").alias("other"))
    return partial.join(whole.where("node = _last").drop("_last"), ["words", "country", "roles"]).select("node", "other")


def _merged(records: DataFrame, links: DataFrame) -> DataFrame:
    """``records`` with linked identities made one."""
    groups = linked_groups(links, "node", "other").withColumnRenamed("node", "identity")
    return records.join(groups, "identity", "left").withColumn("identity", F.coalesce("first", "identity")).drop("first")


def resolve_actors(actors: DataFrame) -> DataFrame:
    """Every actor record with the identity it belongs to.

    An identity takes the key, name and code of its most complete record, the
    one with most events among those.  ``actors`` is the result of
    :func:`observed_actors`.
    """
    none, words, country, roles = F.lit(""), F.col("words"), F.col("country"), F.col("roles")
    has = lambda column: column != ""
    records = _described(actors).withColumn("identity", F.col("actor_key"))
    records = _merged(records, _same_records(records).union(_spelling_links(records)))
    # Records that lack one thing first, so that those with a name alone find one identity, not its parts.
    for lacking in (
        [(has(words) & has(country) & has(roles), (words, none, roles)),
         (has(words) & has(country) & has(roles), (none, country, roles)),
         (has(words) & roles.contains(" "), (words, country, F.col("first_role")))],
        [(has(words) & (has(country) | has(roles)), (words, none, none))],
    ):
        records = _merged(records, _partial_links(records, lacking))
    members = actors.join(records.select("actor_key", "identity"), "actor_key")
    complete = sum((F.col(f"actor_{field}").isNotNull().cast("int") for field in ACTOR_FIELDS), F.lit(0))
    best = lambda column: F.max_by(column, F.struct(complete, "actor_event_signal_count", "actor_key"))
    identities = members.groupBy("identity").agg(
        best("actor_key").alias("identity_key"), best("actor_name").alias("identity_name"),
        best("actor_code").alias("identity_code"), F.count("*").alias("identity_record_count"),
        F.sum("actor_event_signal_count").alias("identity_event_signal_count"))
    return members.join(identities, "identity").select(*IDENTITY_COLUMNS)
