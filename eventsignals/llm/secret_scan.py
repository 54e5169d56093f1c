"""Finding secrets in versioned texts with a ledger of scanned content.

Every version of a text is addressed by its SHA-256.  The ledger, a Parquet
table, remembers which rule versions have seen which content, so a run scans
only new pairs of the two and joins what is known back to all paths.  All of
it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """Leftmost matches of ``pattern`` whose ``group`` has ``min_chars`` code points or more.

    Raise ``version`` whenever the rule changes, so that old content is scanned again.
    """

    kind: str
    pattern: str
    min_chars: int
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: A named credential being assigned, a cloud access key id, a long hexadecimal token.
SECRET_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               8, group=2),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),
)
FOUND = "array<struct<start:bigint,kind:string,end:bigint>>"
LEDGER = f"blob string, rules array<string>, found {FOUND}"


def matches(text: Column, rule: SecretRule) -> Column:
    """The spans of one rule in a text, in code points, as an array of (start, kind, end).

    The parts between matches and the matches alternate, so adding up their
    lengths gives each position.
    """
    pattern = F.lit(rule.pattern)

    def placed(hits: Column) -> Column:
        pairs = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), hits.alias("hit"),
                             F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(None).cast(FOUND).alias("found"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.length(pair["gap"])
            end = begin + F.length(pair["hit"])
            span = F.array(F.struct(begin.alias("start"), F.lit(rule.kind).alias("kind"), end.alias("end")))
            found = F.when(F.length(pair["value"]) >= rule.min_chars,
                           F.concat(F.coalesce(state["found"], F.array().cast(FOUND)), span)).otherwise(state["found"])
            return F.struct(end.alias("at"), found.alias("found"))

        return F.aggregate(pairs, start, step, lambda state: state["found"])

    hits = F.array(F.regexp_extract_all(text, pattern, F.lit(0)))
    return F.coalesce(F.transform(hits, lambda h: F.when(F.size(h) > 0, placed(h)))[0], F.array().cast(FOUND))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty if nothing has been written there yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_new_content(versions: DataFrame, ledger_path: str, text_col: str = "text",
                     rules: Sequence[SecretRule] = SECRET_RULES) -> None:
    """Scan each distinct text for the rules that the ledger lacks for it, and add the outcome."""
    ledger = read_ledger(versions.sparkSession, ledger_path)
    known = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    wanted = F.array(*(F.lit(rule.key) for rule in rules))
    unseen = blobs.join(known, "blob", "left").select(
        "blob", "text", F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>"))).alias("rules")) \
        .where(F.size("rules") > 0)
    found = F.concat(*(F.when(F.array_contains("rules", rule.key), matches(F.col("text"), rule))
                       .otherwise(F.array().cast(FOUND)) for rule in rules))
    unseen.select("blob", "rules", found.alias("found")).write.mode("append").parquet(ledger_path)


def find_secrets(versions: DataFrame, ledger_path: str, text_col: str = "text",
                 rules: Sequence[SecretRule] = SECRET_RULES) -> DataFrame:
    """All columns of ``versions`` and ``secrets``, the spans found in the row's text.

    ``secrets`` (replacing a column of this name) is an array of (start, kind,
    end) in code points, end exclusive, ordered by start and then by the rules'
    order.  It is empty, never null; a null text counts as empty.  Repeated
    rows are scanned once and each get the result.  ``ledger_path`` is a
    folder on shared storage that keeps what has been scanned for later runs.
    """
    scan_new_content(versions, ledger_path, text_col, rules)
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    place = F.array_position
    # What an older version of a rule found no longer counts.
    key = F.create_map(*(F.lit(value) for rule in rules for value in (rule.kind, rule.key)))
    current = F.filter("found", lambda x: F.array_contains("rules", F.try_element_at(key, x["kind"])))
    known = read_ledger(versions.sparkSession, ledger_path) \
        .withColumn("found", current).where(F.size("found") > 0) \
        .groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
    order = F.transform("found", lambda x: F.struct(
        x["start"].alias("start"), place(kinds, x["kind"]).alias("place"), x["kind"].alias("kind"), x["end"].alias("end")))
    spans = F.transform(F.array_sort(F.filter(order, lambda x: x["place"] > 0)), lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    secrets = known.select(F.col("blob").alias("_blob"), spans.alias("_secrets"))
    return versions.withColumn("_blob", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)) \
        .join(secrets, "_blob", "left") \
        .withColumn("secrets", F.coalesce("_secrets", F.array().cast(FOUND))).drop("_blob", "_secrets")


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every span of ``secrets`` (ordered by start) replaced by ``mask``, overlapping ones once."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        done = F.when(span["start"] >= state["at"], F.concat(state["done"], gap, F.lit(mask))).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

    rest = lambda state: F.concat(state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)
