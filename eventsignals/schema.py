"""Fixed schemas of the feed and of the lookup.

The event export is a headerless, tab-separated file whose 61 fields are
identified by position only.  Every field is read as text; typing happens in
staging so that a bad value becomes NULL instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 61 positional fields of an event export line, in file order.
EVENT_FIELDS: tuple[str, ...] = (
    "GLOBALEVENTID", "SQLDATE", "MonthYear", "Year", "FractionDate",
    "Actor1Code", "Actor1Name", "Actor1CountryCode", "Actor1KnownGroupCode",
    "Actor1EthnicCode", "Actor1Religion1Code", "Actor1Religion2Code",
    "Actor1Type1Code", "Actor1Type2Code", "Actor1Type3Code",
    "Actor2Code", "Actor2Name", "Actor2CountryCode", "Actor2KnownGroupCode",
    "Actor2EthnicCode", "Actor2Religion1Code", "Actor2Religion2Code",
    "Actor2Type1Code", "Actor2Type2Code", "Actor2Type3Code",
    "IsRootEvent", "EventCode", "EventBaseCode", "EventRootCode", "QuadClass",
    "GoldsteinScale", "NumMentions", "NumSources", "NumArticles", "AvgTone",
    "Actor1Geo_Type", "Actor1Geo_FullName", "Actor1Geo_CountryCode",
    "Actor1Geo_ADM1Code", "Actor1Geo_ADM2Code", "Actor1Geo_Lat",
    "Actor1Geo_Long", "Actor1Geo_FeatureID",
    "Actor2Geo_Type", "Actor2Geo_FullName", "Actor2Geo_CountryCode",
    "Actor2Geo_ADM1Code", "Actor2Geo_ADM2Code", "Actor2Geo_Lat",
    "Actor2Geo_Long", "Actor2Geo_FeatureID",
    "ActionGeo_Type", "ActionGeo_FullName", "ActionGeo_CountryCode",
    "ActionGeo_ADM1Code", "ActionGeo_ADM2Code", "ActionGeo_Lat",
    "ActionGeo_Long", "ActionGeo_FeatureID",
    "DATEADDED", "SOURCEURL",
)

FIELD_COUNT = len(EVENT_FIELDS)

#: Column holding the name of the export file a row came from.
SOURCE_FILE = "source_file"
#: The scope key: where the event happened (not who took part).
SCOPE_KEY = "ActionGeo_CountryCode"

EVENT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in EVENT_FIELDS])

#: Extracted export rows as landed: the 61 fields plus the file they came from.
FEED_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType(), True)])

LOOKUP_SCHEMA = T.StructType([
    T.StructField("country_name", T.StringType(), True),
    T.StructField("fips_code", T.StringType(), True),
    T.StructField("notes", T.StringType(), True),
])

LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("modification_time", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
])

#: Suffix of an event export archive in the feed listing (case-sensitive).
EXPORT_ZIP_SUFFIX = ".export.CSV.zip"
EXPORT_SUFFIX = ".export.CSV"
