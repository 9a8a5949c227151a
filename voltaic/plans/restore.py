"""Roll the stored vehicle table back to a dated snapshot after a bad load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.history import snapshot_as_of
from voltaic.operators.merge import as_stored_vehicles, reconcile
from voltaic.sinks.tables import overwrite_table
from voltaic.sources.tables import read_table

SUMMARY = (
    "snapshot_date date, n_before bigint, n_after bigint, n_removed bigint, n_added bigint, "
    "n_changed bigint, n_same bigint"
)


def restore_table(snapshots: DataFrame, table_path: str, as_of: dt.date, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``table_path`` by its newest snapshot not after ``as_of``.

    Readers see the whole old or the whole new table at any time, and the old files
    stay beside it (see :func:`overwrite_table`), so a restore can be undone.  Returns
    one row: the date restored, rows before and after, and how many vehicle ids were
    removed, added, changed or stayed the same.  Without such a snapshot the table is
    left alone and the result is empty.
    """
    spark = snapshots.sparkSession
    dated = snapshot_as_of(snapshots, as_of)
    restored = as_stored_vehicles(dated)
    before = as_stored_vehicles(read_table(spark, table_path, fmt))
    date, n_after = dated.agg(F.max("snapshot_date"), F.count(F.lit(1))).first()
    if not n_after:
        return spark.createDataFrame([], SUMMARY)
    counts = {row["status"]: row["count"] for row in reconcile(restored, before).groupBy("status").count().collect()}
    n_before = before.count()
    overwrite_table(restored, table_path, fmt)
    ids = [counts.get(status, 0) for status in ("missing", "new", "changed", "same")]
    return spark.createDataFrame([(date, n_before, n_after, *ids)], SUMMARY)
