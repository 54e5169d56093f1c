"""Raw load and staging: scope, lineage, typing and classification.

The raw table keeps the in-scope rows exactly as text, with the file each row
came from, the matched country name and one load time per run.  Staging types
and cleans them in one projection: it never drops a row, never shuffles, and a
value that cannot be typed becomes NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsignals.functions.calendar import month_start, week_start
from eventsignals.functions.labels import (
    PUBLIC_SAFETY_ROOT_CODES, is_conflict, is_public_safety, quad_label,
)
from eventsignals.functions.text import (
    clean_text, lenient_double, lenient_int, parse_day, parse_instant,
)
from eventsignals.operators.ranking import ordinal_key
from eventsignals.operators.scope import scope_events
from eventsignals.plans._time import instant_lit
from eventsignals.schema import EVENT_FIELDS, SOURCE_FILE
from eventsignals.sources.text_files import read_event_files

RAW_COLUMNS: tuple[str, ...] = EVENT_FIELDS + ("filename", "sea_country_name", "loaded_at_utc")

DEFAULT_REGION = "Southeast Asia"


class NoReadyFileError(RuntimeError):
    """Raised when a raw load is asked to read no file at all."""


def load_raw_files(spark: SparkSession, paths: Sequence[str], lookup: DataFrame,
                   loaded_at: dt.datetime | str) -> DataFrame:
    """In-scope rows of the given extracted export files (for example the ready ones).

    ``paths`` is a file list (one entry per landed file, not per row); an
    empty list is an error rather than an empty load.
    """
    if not paths:
        raise NoReadyFileError("no extracted export file is ready to load")
    return load_raw(read_event_files(spark, list(paths)), lookup, loaded_at)


def load_raw(feed: DataFrame, lookup: DataFrame, loaded_at: dt.datetime | str) -> DataFrame:
    """In-scope feed rows as text, with lineage and the run's load time."""
    scoped = scope_events(feed, lookup, country_col="sea_country_name")
    return scoped.select(
        *EVENT_FIELDS,
        F.col(SOURCE_FILE).alias("filename"),
        "sea_country_name",
        instant_lit(loaded_at).alias("loaded_at_utc"),
    )


def _actor_columns(n: int) -> list[Column]:
    fields = ("Code", "Name", "CountryCode", "Type1Code", "Type2Code", "Type3Code")
    names = ("code", "name", "country_code", "type1_code", "type2_code", "type3_code")
    return [clean_text(f"Actor{n}{f}").alias(f"actor{n}_{c}") for f, c in zip(fields, names)]


def staged_columns(public_safety_codes: Iterable[str] = PUBLIC_SAFETY_ROOT_CODES) -> list[Column]:
    """The staged event projection over raw columns (see :func:`stage_events`)."""
    event_date = parse_day("SQLDATE")
    quad = lenient_int("QuadClass")
    root = clean_text("EventRootCode")
    return [
        lenient_int("GLOBALEVENTID", "long").alias("global_event_id"),
        event_date.alias("event_date"),
        week_start(event_date).alias("event_week_start"),
        month_start(event_date).alias("event_month_start"),
        lenient_int("MonthYear").alias("event_month_year"),
        lenient_int("Year").alias("event_year"),
        lenient_double("FractionDate").alias("fraction_date"),
        *_actor_columns(1),
        *_actor_columns(2),
        lenient_int("IsRootEvent").alias("is_root_event"),
        clean_text("EventCode").alias("event_code"),
        clean_text("EventBaseCode").alias("event_base_code"),
        root.alias("event_root_code"),
        quad.alias("quad_class"),
        quad_label(quad).alias("quad_class_label"),
        is_conflict(quad).alias("is_conflict_quad"),
        is_public_safety(root, public_safety_codes).alias("is_public_safety_signal"),
        lenient_double("GoldsteinScale").alias("goldstein_scale"),
        lenient_int("NumMentions").alias("num_mentions"),
        lenient_int("NumSources").alias("num_sources"),
        lenient_int("NumArticles").alias("num_articles"),
        lenient_double("AvgTone").alias("avg_tone"),
        clean_text("ActionGeo_Type").alias("action_geo_type"),
        clean_text("ActionGeo_FullName").alias("action_geo_full_name"),
        clean_text("ActionGeo_CountryCode").alias("action_geo_country_code"),
        clean_text("ActionGeo_ADM1Code").alias("action_geo_adm1_code"),
        clean_text("ActionGeo_ADM2Code").alias("action_geo_adm2_code"),
        lenient_double("ActionGeo_Lat").alias("action_geo_lat"),
        lenient_double("ActionGeo_Long").alias("action_geo_long"),
        clean_text("ActionGeo_FeatureID").alias("action_geo_feature_id"),
        clean_text("sea_country_name").alias("sea_country_name"),
        parse_instant("DATEADDED").alias("date_added"),
        clean_text("SOURCEURL").alias("source_url"),
        F.col("filename").alias("source_file"),
        F.col("loaded_at_utc"),
    ]


def stage_events(raw: DataFrame,
                 public_safety_codes: Iterable[str] = PUBLIC_SAFETY_ROOT_CODES) -> DataFrame:
    """One typed, cleaned and classified row per raw row (45 columns).

    Text is trimmed of spaces (Unicode spaces included) with empty as NULL;
    integers accept decimal text rounded half away from zero; days and
    publication times parse compact text.  The quad class gets its label and
    conflict flag, the root code its public-safety flag; both flags are false
    on NULL.
    """
    return raw.select(*staged_columns(public_safety_codes))


# Raw field behind each typed staged column, for cast-failure accounting.
TYPED_SOURCES: tuple[tuple[str, str], ...] = (
    ("global_event_id", "GLOBALEVENTID"),
    ("event_date", "SQLDATE"),
    ("event_month_year", "MonthYear"),
    ("event_year", "Year"),
    ("fraction_date", "FractionDate"),
    ("is_root_event", "IsRootEvent"),
    ("quad_class", "QuadClass"),
    ("goldstein_scale", "GoldsteinScale"),
    ("num_mentions", "NumMentions"),
    ("num_sources", "NumSources"),
    ("num_articles", "NumArticles"),
    ("avg_tone", "AvgTone"),
    ("action_geo_lat", "ActionGeo_Lat"),
    ("action_geo_long", "ActionGeo_Long"),
    ("date_added", "DATEADDED"),
)


def staging_cast_failures(raw: DataFrame) -> DataFrame:
    """Per typed column, raw values present but not typeable (``column_name, failed_count``).

    One pass over the raw rows: every count is a ``count_if`` of the same
    aggregate, then the single result row is unpivoted.
    """
    typed = _typed_expressions()
    aggs = []
    for column_name, source in TYPED_SOURCES:
        present = clean_text(source).isNotNull()
        failed = present & typed[column_name].isNull()
        aggs.append(F.count_if(failed).alias(column_name))
    counts = raw.agg(*aggs)
    return counts.unpivot([], [c for c, _ in TYPED_SOURCES], "column_name", "failed_count")


def _typed_expressions() -> dict[str, Column]:
    return {
        "global_event_id": lenient_int("GLOBALEVENTID", "long"),
        "event_date": parse_day("SQLDATE"),
        "event_month_year": lenient_int("MonthYear"),
        "event_year": lenient_int("Year"),
        "fraction_date": lenient_double("FractionDate"),
        "is_root_event": lenient_int("IsRootEvent"),
        "quad_class": lenient_int("QuadClass"),
        "goldstein_scale": lenient_double("GoldsteinScale"),
        "num_mentions": lenient_int("NumMentions"),
        "num_sources": lenient_int("NumSources"),
        "num_articles": lenient_int("NumArticles"),
        "avg_tone": lenient_double("AvgTone"),
        "action_geo_lat": lenient_double("ActionGeo_Lat"),
        "action_geo_long": lenient_double("ActionGeo_Long"),
        "date_added": parse_instant("DATEADDED"),
    }


def stage_countries(lookup: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Lookup countries keyed 1..n in name order, with the region label.

    Name and code stay untrimmed so they match the raw scope exactly; notes
    are cleaned.
    """
    keyed = ordinal_key(lookup, "country_name", "sea_country_key")
    return keyed.select(
        "sea_country_key",
        F.col("country_name").alias("sea_country_name"),
        F.col("fips_code").alias("action_geo_country_code"),
        F.lit(region).alias("region_name"),
        clean_text("notes").alias("notes"),
    )
