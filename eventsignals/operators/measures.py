"""Aggregate measures shared by every mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signal_measures(mentions: str = "num_mentions", sources: str = "num_sources",
                    articles: str = "num_articles", tone: str = "avg_tone",
                    goldstein: str = "goldstein_scale") -> list[Column]:
    """Summed counts (NULL as 0) and unweighted means of tone and Goldstein scale.

    Means skip NULL and are NULL when every value is NULL.
    """
    def total(c: str, alias: str) -> Column:
        return F.sum(F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long"))).alias(alias)

    return [
        total(mentions, "total_mentions"),
        total(sources, "total_sources"),
        total(articles, "total_articles"),
        F.avg(tone).alias("avg_tone"),
        F.avg(goldstein).alias("avg_goldstein_scale"),
    ]


def flag_counts(conflict: str = "is_conflict_quad",
                public_safety: str = "is_public_safety_signal") -> list[Column]:
    """Numbers of conflict rows and of public-safety rows."""
    return [
        F.count_if(F.col(conflict)).alias("conflict_signal_count"),
        F.count_if(F.col(public_safety)).alias("public_safety_signal_count"),
    ]


MEASURE_COLUMNS: tuple[str, ...] = (
    "total_mentions", "total_sources", "total_articles", "avg_tone", "avg_goldstein_scale",
)


#: Columns of mergeable mean state: sums and non-NULL counts, never means.
MEAN_STATE: tuple[tuple[str, str, str], ...] = (
    ("avg_tone", "_tone_sum", "_tone_n"),
    ("avg_goldstein_scale", "_goldstein_sum", "_goldstein_n"),
)


def partial_measures(tone: str = "avg_tone", goldstein: str = "goldstein_scale") -> list[Column]:
    """Like :func:`signal_measures`, but means are kept as sums and non-NULL counts.

    Partials of separate batches merge by summing every column; only the
    final step divides (see :func:`finish_means`).
    """
    totals = signal_measures()[:3]
    return totals + [
        F.sum(F.col(tone)).alias("_tone_sum"), F.count(F.col(tone)).alias("_tone_n"),
        F.sum(F.col(goldstein)).alias("_goldstein_sum"),
        F.count(F.col(goldstein)).alias("_goldstein_n"),
    ]


def finish_means(df):
    """Turn mean state columns into ``avg_tone`` and ``avg_goldstein_scale`` (NULL without values)."""
    for mean, total, n in MEAN_STATE:
        df = df.withColumn(mean, F.when(F.col(n) > 0, F.col(total) / F.col(n))).drop(total, n)
    return df
