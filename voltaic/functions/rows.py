"""How many rows a group has, also where rows are stored once with their number, and hashes of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count(weight: str | None = None) -> Column:
    """Rows of a group; a row counts as often as its ``weight`` column says."""
    return F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(weight), F.lit(0))


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of the columns' values; which of them are null counts too."""
    return F.xxhash64(*columns, *[F.isnull(name) for name in columns])
