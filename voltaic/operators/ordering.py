"""Ordered outputs: a top-n preview and globally numbered rows.

A global row number is not a window over the whole table (that would move
every row into one task).  Rows are range-partitioned and sorted, the sorted
result is checkpointed so both passes see the same partitions, each
partition's row count is taken, and a small table of partition offsets is
broadcast back.  Its size is the number of partitions, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.schema import VEHICLE_COLUMNS


def vehicle_table_order(columns: list[str] | None = None) -> list[Column]:
    """Table order of vehicle rows: dol_vehicle_id ascending with nulls last,
    then every other column ascending with nulls first (text by code point)."""
    columns = columns or VEHICLE_COLUMNS
    return [F.asc_nulls_last("dol_vehicle_id")] + [
        F.asc_nulls_first(c) for c in columns if c != "dol_vehicle_id"
    ]


def preview(df: DataFrame, order: list[Column], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``position`` 1..n.

    Plans as a top-n (``TakeOrderedAndProject``): each task keeps its best n
    rows, so only n rows per task are shuffled.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *df.columns)


def number_rows(
    df: DataFrame, order: list[Column], name: str = "position", keep: list[str] | None = None, whole: int = 0
) -> DataFrame:
    """Rows of ``df`` with their 1-based ``position`` in ``order``.

    Only the ``keep`` columns (default: all) are carried past the sort, so the
    checkpoint holds just what the result needs.  With ``whole``, the struct ``row``
    holds every column of the first ``whole`` rows and is null for the others, so that
    a preview comes from the same sort.  Needs a reliable checkpoint directory
    (``spark.checkpoint.dir``).
    """
    keep = keep or df.columns
    # The lower 33 bits of the generated id count the rows of a partition.
    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    row = [F.when(in_part < whole, F.struct(*df.columns)).alias("row")] if whole else []
    # Rows equal on every sort key are interchangeable, so a per-row id breaks
    # their ties: the range partitioner can then split even a group of copies
    # holding a large share of the table over several tasks.
    salted = df.withColumn("_tie", F.monotonically_increasing_id())
    tagged = (
        salted.orderBy(*order, F.col("_tie"))
        .select(*keep, *row, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_base"))
    offsets = sizes.select(
        "_part",
        "_base",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = F.col("_offset") + F.col("_mid") - F.col("_base") + 1
    first = [F.when(position <= whole, F.col("row")).alias("row")] if whole else []
    return numbered.select(position.alias(name), *keep, *first)


def with_earlier_max(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Rows of ``df`` with the greatest ``value`` of all rows before them in ``order``.

    Sorted ranges are handled in parallel; each also starts from the greatest
    value of the ranges before it, one row per range.  The first row gets null.
    """
    ranged = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    ranges = ranged.groupBy("_part").agg(F.max(value).alias("_max"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_part", F.max("_max").over(earlier).alias("_start"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = ranged.join(F.broadcast(starts), "_part")
    return joined.select(*df.columns, F.greatest("_start", F.max(value).over(inside)).alias(name))
