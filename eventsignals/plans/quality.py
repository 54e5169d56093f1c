"""The warehouse's sixty data checks as one report table.

Fifty-three declared checks (not-NULL, unique and reference rules on
staging, dimensions, fact and marts) and seven rule checks (marts not empty,
date derivations, layer row counts, event count of one, no future dates,
non-negative counts, country scope).  Each yields one report row with its
violation count and a ``pass`` / ``fail`` verdict.

Rules about single events are counted while the fact is written.  Declared
not-NULL rules over another table share one aggregate; declared unique rules over
one table share one shuffle; reference rules aggregate child keys before the anti join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventsignals.operators import checks

REPORT_SCHEMA = ("check_name string, check_type string, table_name string, "
                 "column_name string, violations long")

REPORT_COLUMNS: tuple[str, ...] = (
    "check_name", "check_type", "table_name", "column_name", "violations", "verdict",
)


@dataclass(frozen=True)
class TableRules:
    """Declared rules of one table."""
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    references: Mapping[str, tuple[str, str]] = field(default_factory=dict)


# Declared rules per table; references name (parent table, parent key).
DECLARED_RULES: dict[str, TableRules] = {
    "stg_events": TableRules(not_null=(
        "global_event_id", "event_date", "sea_country_name", "action_geo_country_code",
        "event_code", "event_root_code")),
    "stg_countries": TableRules(
        not_null=("sea_country_key", "sea_country_name", "action_geo_country_code", "region_name"),
        unique=("sea_country_key", "sea_country_name", "action_geo_country_code")),
    "dim_date": TableRules(not_null=("date_key", "event_date"), unique=("date_key", "event_date")),
    "dim_country": TableRules(
        not_null=("country_key", "country_name", "action_geo_country_code"),
        unique=("country_key", "country_name", "action_geo_country_code")),
    "dim_event_code": TableRules(not_null=("event_code_key",), unique=("event_code_key",)),
    "dim_actor": TableRules(not_null=("actor_key",), unique=("actor_key",)),
    "fact_event_signal": TableRules(
        not_null=("event_signal_key", "global_event_id", "date_key", "country_key",
                  "event_code_key", "event_count"),
        unique=("event_signal_key", "global_event_id"),
        references={"date_key": ("dim_date", "date_key"),
                    "country_key": ("dim_country", "country_key"),
                    "event_code_key": ("dim_event_code", "event_code_key")}),
    "mart_regional_spike_monitoring": TableRules(not_null=(
        "country_key", "country_name", "week_start_date", "event_signal_count")),
    "mart_country_event_profile": TableRules(not_null=(
        "country_key", "country_name", "event_code_key", "event_signal_count",
        "country_event_rank")),
    "mart_country_actor_profile": TableRules(not_null=(
        "country_key", "country_name", "actor_key", "actor_position",
        "actor_event_signal_count", "country_actor_rank")),
}

MART_NAMES: tuple[str, ...] = (
    "mart_regional_spike_monitoring", "mart_country_event_profile", "mart_country_actor_profile",
)


def _row(check_name: str, check_type: str, table: str, column: str | None,
         violations: DataFrame) -> DataFrame:
    """Shape a one-row ``violations`` frame into a report row."""
    return violations.select(
        F.lit(check_name).alias("check_name"),
        F.lit(check_type).alias("check_type"),
        F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"),
        F.col("violations").cast("long").alias("violations"))


def _per_column(wide: DataFrame, table: str, cols: Sequence[str], check_type: str) -> DataFrame:
    """Report rows from a one-row frame holding one violation count per checked column."""
    rows = wide.unpivot([], list(cols), "column_name", "violations")
    return rows.selectExpr(
        f"concat('{check_type}_{table}_', column_name) AS check_name",
        f"'{check_type}' AS check_type",
        f"'{table}' AS table_name",
        "column_name",
        "coalesce(cast(violations AS long), 0L) AS violations")


def declared_parts(tables: Mapping[str, DataFrame],
                   rules: Mapping[str, TableRules] = DECLARED_RULES) -> list[DataFrame]:
    """The declared rules as separate small frames, one per table and rule family."""
    parts: list[DataFrame] = []
    for table, rule in rules.items():
        df = tables[table]
        if rule.not_null:
            wide = df.agg(*[F.expr(f"count_if({c} IS NULL) AS {c}") for c in rule.not_null])
            parts.append(_per_column(wide, table, rule.not_null, "not_null"))
        if rule.unique:
            # Stack the keys in their own type when they share one (longs
            # shuffle smaller than their text); mixed types meet as text.
            types = {df.schema[c].dataType.simpleString() for c in rule.unique}
            value_type = types.pop() if len(types) == 1 else "string"
            dups = checks.duplicate_values(df, rule.unique, value_type=value_type)
            wide = dups.agg(*[F.expr(f"count_if(key_column = '{c}') AS {c}") for c in rule.unique])
            parts.append(_per_column(wide, table, rule.unique, "unique"))
        if rule.references:
            keys = checks.key_counts(df, list(rule.references), "string")
            parts.append(_reference_part(tables, table, rule, keys))
    return parts


def _reference_part(tables: Mapping[str, DataFrame], table: str, rule: TableRules, keys: DataFrame) -> DataFrame:
    """Report rows of a table's reference rules, from its counted keys."""
    refs = {c: (tables[p], k) for c, (p, k) in rule.references.items()}
    missing = checks.missing_keys(keys, refs)
    wide = missing.agg(*[F.sum(F.when(F.col("column_name") == c, F.col("fact_rows"))).alias(c) for c in refs])
    return _per_column(wide, table, list(refs), "relationships")


RULE_TABLES: dict[str, str] = {
    "check_marts_not_empty": "analysis marts",
    "check_date_derivations": "stg_events",
    "check_layer_row_counts": "raw, staging, fact",
    "check_event_count_is_one": "fact_event_signal",
    "check_no_future_dates": "stg_events",
    "check_non_negative_metrics": "fact_event_signal",
    "check_country_scope": "stg_events",
}


def staged_rules(as_of: dt.date | dt.datetime | str) -> dict[str, Column]:
    """What a staged row can break on its own, by check name; true is a violation."""
    return {
        **{f"not_null_stg_events_{c}": F.col(c).isNull() for c in DECLARED_RULES["stg_events"].not_null},
        "check_date_derivations": checks.wrong_derivation(),
        "check_no_future_dates": checks.in_future(as_of),
    }


def fact_rules() -> dict[str, Column]:
    """What a fact row can break on its own, by check name; true is a violation."""
    return {
        **{f"not_null_fact_event_signal_{c}": F.col(c).isNull() for c in DECLARED_RULES["fact_event_signal"].not_null},
        "check_event_count_is_one": F.col("event_count") != 1,
        "check_non_negative_metrics": checks.any_negative(),
    }


#: Counted beside the rules: all rows of a table.
ROWS = "rows"


def _counts(rules: Mapping[str, Column]) -> list[Column]:
    return [F.count(F.lit(1)).alias(ROWS), *(F.count_if(broken).alias(name) for name, broken in rules.items())]


class RowChecks:
    """Counts of what staged and fact rows break, taken while the fact is written.

    Pass rows through :meth:`staged` and :meth:`fact` on their way to the
    table; once it is written, :meth:`result` has the counts without another scan.
    """

    def __init__(self, as_of: dt.date | dt.datetime | str):
        self.as_of = as_of
        self._staged, self._fact = Observation(), Observation()

    def staged(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._staged, *_counts(staged_rules(self.as_of)))

    def fact(self, rows: DataFrame) -> DataFrame:
        # A fact row has no country key exactly where its name and code are no scope country.
        return rows.observe(self._fact, *_counts({**fact_rules(), "check_country_scope": F.col("country_key").isNull()}))

    def result(self) -> tuple[dict[str, int], dict[str, int]]:
        return self._staged.get, self._fact.get


def count_row_checks(staged: DataFrame, fact: DataFrame, countries: DataFrame,
                     as_of: dt.date | dt.datetime | str) -> tuple[dict[str, int], dict[str, int]]:
    """The same counts from tables that are already stored: a scan of each, and one for the scope."""
    found = [staged.agg(*_counts(staged_rules(as_of))), fact.agg(*_counts(fact_rules())),
             checks.pairs_outside(staged, countries).agg(F.count(F.lit(1)).alias("check_country_scope"))]
    with ThreadPoolExecutor(max_workers=len(found)) as pool:
        in_staged, in_fact, outside = pool.map(lambda counts: counts.first().asDict(), found)
    return in_staged, in_fact | outside


def row_check_rows(counts: tuple[dict[str, int], dict[str, int]]) -> list[tuple]:
    """Report rows of all row-by-row checks."""
    rows = []
    for table, found in zip(("stg_events", "fact_event_signal"), counts):
        for name, violations in found.items():
            if name in RULE_TABLES:
                rows.append((name, "rule", RULE_TABLES[name], None, violations))
            elif name != ROWS:
                rows.append((name, "not_null", table, name.removeprefix(f"not_null_{table}_"), violations))
    return rows


LAYER_RULE = "check_layer_row_counts"
MARTS_RULE = "check_marts_not_empty"


def quality_report(tables: Mapping[str, DataFrame], raw: DataFrame, as_of: dt.date | dt.datetime | str,
                   counts: tuple[dict[str, int], dict[str, int]] | None = None, parallelism: int = 8) -> DataFrame:
    """All sixty checks: ``check_name, check_type, table_name, column_name, violations, verdict``.

    ``counts`` are those that :class:`RowChecks` took when the fact was written.
    With them the report reads the fact twice, for repeated keys and for
    references, and of the raw table only its number of rows.  The small
    aggregates behind the rows run as concurrent Spark jobs.
    """
    fact = tables["fact_event_signal"]
    if counts is None:
        counts = count_row_checks(tables["stg_events"], fact, tables["stg_countries"], as_of)
    rule = DECLARED_RULES["fact_event_signal"]
    keys = declared_parts(tables, {"fact_event_signal": TableRules(unique=rule.unique)})
    parts = keys + whole_table_parts(tables, checks.key_counts(fact, list(rule.references), "string"))
    layers = layer_row([raw.count(), counts[0][ROWS], counts[1][ROWS]])
    return finish_report(raw.sparkSession, row_check_rows(counts) + collect_parts(parts, parallelism) + [layers])


def whole_table_parts(tables: Mapping[str, DataFrame], fact_references: DataFrame) -> list[DataFrame]:
    """Report rows of the checks that need whole tables, without reading the fact.

    Dimension, lookup and mart rules run on those tables (bounded by the
    number of countries, days, codes, actors and weeks).  ``fact_references``
    holds the fact's foreign keys, counted.
    """
    rules = {name: rule for name, rule in DECLARED_RULES.items()
             if name not in ("stg_events", "fact_event_signal")}
    with ThreadPoolExecutor(max_workers=len(rules)) as pool:  # making the plans takes longer than running them
        found = pool.map(lambda name: declared_parts(tables, {name: rules[name]}), rules)
        parts = [part for table_parts in found for part in table_parts]
    parts.append(_reference_part(tables, "fact_event_signal", DECLARED_RULES["fact_event_signal"], fact_references))
    marts = checks.empty_tables({m: tables[m] for m in MART_NAMES})
    parts.append(_row(MARTS_RULE, "rule", RULE_TABLES[MARTS_RULE], None,
                      marts.agg(F.count(F.lit(1)).alias("violations"))))
    return parts


def collect_parts(parts: Sequence[DataFrame], parallelism: int = 8) -> list[tuple]:
    """Run small report parts as concurrent jobs and return their rows."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(lambda part: part.collect(), parts))
    return [tuple(r) for result in results for r in result]


def finish_report(spark, rows: Sequence[tuple]) -> DataFrame:
    """The report table from ``check_name, check_type, table_name, column_name, violations`` rows."""
    report = spark.createDataFrame(list(rows), REPORT_SCHEMA)
    verdict = F.when(F.col("violations") == 0, "pass").otherwise("fail")
    return report.withColumn("verdict", verdict).select(*REPORT_COLUMNS)


def layer_row(counts: Sequence[int]) -> tuple:
    """The layer row-count check from the raw, staged and fact row counts."""
    return (LAYER_RULE, "rule", RULE_TABLES[LAYER_RULE], None, 0 if len(set(counts)) <= 1 else 1)
