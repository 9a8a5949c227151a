"""The process job: raw records above a threshold, counted per group, stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.counts import group_counts
from voltaic.sinks.tables import overwrite_table

DEFAULT_THRESHOLD = 100


def threshold_counts(
    raw: DataFrame, threshold: int = DEFAULT_THRESHOLD, value: str = "some_column", key: str = "another_column"
) -> DataFrame:
    """Rows with ``value`` strictly above ``threshold``, counted per ``key``.

    A null value never passes; the key is grouped exactly as stored, with null
    as its own group.  The filter is pushed into the Parquet scan.
    """
    return group_counts(raw.where(F.col(value) > F.lit(threshold)), [key], "count")


def process(raw: DataFrame, out_path: str, threshold: int = DEFAULT_THRESHOLD, fmt: str = "parquet") -> DataFrame:
    """Store :func:`threshold_counts` as the processed table and return it as stored."""
    overwrite_table(threshold_counts(raw, threshold), out_path, fmt)
    return raw.sparkSession.read.format(fmt).load(out_path)
