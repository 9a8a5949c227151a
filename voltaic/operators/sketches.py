"""Approximate summaries with bounded memory per group.

These run as ordinary partial/final aggregations whose buffers are sketches,
so memory per group does not grow with the group's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.counts import rank_by


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``key`` (HyperLogLog++).

    With ``rsd = 0.01`` the relative standard error is 1%, so a 5% bound holds
    with a wide margin; a group without values gives exactly 0.
    """
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("approx_distinct"))


def approx_quantiles_by(
    df: DataFrame, value: str, by: list[str], probs: list[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per group (Greenwald-Khanna summaries).

    Each returned value occurs in the group and its rank is within
    ``n / accuracy`` of the requested one.  Returns ``by..., n, q`` where ``q``
    is an array aligned with ``probs``.
    """
    cond = F.col(value).isNotNull()
    for g in by:
        cond = cond & F.col(g).isNotNull()
    return (
        df.where(cond)
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(value, probs, accuracy).alias("q"),
        )
    )


def top_values(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null values of ``key`` with counts and rank.

    Counts are exact: the partial aggregation collapses each task's rows per
    value before the shuffle, and the top-k runs over one row per value, so
    the estimate error is zero.  Returns ``key, n, position``.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(key)).limit(k)
    return rank_by(top, [F.desc("n"), F.asc(key)])
