"""Table writers.

Plain Parquet has no transaction log, so a table is never written over in place.
The new rows are written in full to a folder beside it, which then takes its
name; until that moment readers see the old table.  The old folder is kept under
another name, as the writers delete nothing that they did not make.  Dated
snapshots are date partitions, so a reload replaces only its own date.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: Formats without a transaction log of their own.
FILE_FORMATS = ("parquet", "orc", "json", "csv")


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``target`` must not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(path(target)) or not store.rename(path(source), path(target)):
        raise OSError(f"could not move {source} to {target}")


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _beside(path: str) -> str:
    """Start of the names that a table's other folders have; Spark's readers skip them."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_{name}" if parent else f"_{name}"


def recover_table(spark: SparkSession, path: str) -> None:
    """Finish a replacement whose writer was lost between its two moves.

    Only then does no folder have the table's name while the old and the new rows
    both lie beside it.  The new ones are complete, so they become the table.
    """
    if _exists(spark, path):
        return
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{_beside(path)}.old-*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    for old in (str(entry.getPath()) for entry in found):
        new = f"{_beside(path)}.new-{old.rpartition('-')[2]}"
        if _exists(spark, new):
            _move(spark, new, path)
            return


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Create the table at ``path`` or replace all its rows.

    ``df`` may read from the table itself.  A failure at any step leaves the old
    table in place.  If the writer is lost, :func:`recover_table` gives a whole
    table; this function and ``sources.tables.read_table`` call it first.  After a
    replacement the old files are in the folder ``_<name>.old-<id>`` beside the
    table, hidden from Spark's readers, for their owner to remove.  Needs storage
    that renames folders, such as HDFS; formats with a transaction log, such as
    Delta, do their own overwrite.
    """
    if fmt not in FILE_FORMATS:
        df.write.format(fmt).mode("overwrite").save(path)
        return
    spark, run = df.sparkSession, uuid.uuid4().hex
    recover_table(spark, path)
    new, old = f"{_beside(path)}.new-{run}", f"{_beside(path)}.old-{run}"
    df.write.format(fmt).save(new)
    replaces = _exists(spark, path)
    if replaces:
        _move(spark, path, old)
    try:
        _move(spark, new, path)
    except Exception:
        if replaces and not _exists(spark, new):
            return  # a reader has finished the replacement
        if replaces:
            _move(spark, old, path)
        raise


def write_with_metrics(df: DataFrame, path: str, fmt: str = "parquet") -> dict:
    """Overwrite ``path`` with ``df`` and return ``n_rows, n_files, n_bytes``.

    Rows are counted while writing with an observation, so the data is not
    scanned twice; files and bytes are read back from the written folder.
    """
    obs = Observation("write_metrics")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n_rows"))
    overwrite_table(observed, path, fmt)
    n_rows = obs.get["n_rows"]
    files = file_metrics(df.sparkSession, path, fmt)
    return {"n_rows": int(n_rows), **files}


def file_metrics(spark: SparkSession, path: str, fmt: str = "parquet") -> dict:
    """Number of data files of the table at ``path`` and their total bytes.

    Files are listed with the ``binaryFile`` source, selecting only path and
    length so no file content is read; files without rows count too.
    Hidden files (``_SUCCESS``, checksums) are skipped by the listing.  Table
    formats with a log, such as Delta, keep their rows in Parquet files.
    """
    suffix = fmt if fmt in FILE_FORMATS else "parquet"
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*.{suffix}")
        .option("recursiveFileLookup", "true")
        .load(path)
        .agg(F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("length"), F.lit(0)).alias("n_bytes"))
        .first()
    )
    return {"n_files": int(listing["n_files"]), "n_bytes": int(listing["n_bytes"])}


def append_load_audit(
    spark: SparkSession, audit_path: str, table_path: str, metrics: dict, loaded_at: dt.datetime
) -> DataFrame:
    """Append one row of load metrics with the load time to the audit table."""
    row = spark.createDataFrame(
        [(table_path, loaded_at, metrics["n_rows"], metrics["n_files"], metrics["n_bytes"])],
        "table_path string, loaded_at timestamp, n_rows bigint, n_files bigint, n_bytes bigint",
    )
    row.write.mode("append").parquet(audit_path)
    return row


def write_dates(dated: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Store rows with a ``snapshot_date``, replacing the dates that occur and no others."""
    (
        dated.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .save(root)
    )


def write_snapshot(
    df: DataFrame, root: str, snapshot_date: dt.date, loaded_at: dt.datetime, fmt: str = "parquet"
) -> DataFrame:
    """Store ``df`` as the snapshot for ``snapshot_date``, replacing only that date.

    The table is partitioned by ``snapshot_date`` and written with dynamic
    partition overwrite, so other dates are untouched.  An empty snapshot is
    refused, because an empty dynamic overwrite would silently keep the old
    partition.  Returns the written rows as stored.
    """
    dated = df.select(
        F.lit(snapshot_date).cast("date").alias("snapshot_date"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        *df.columns,
    )
    if df.isEmpty():
        raise ValueError(f"the snapshot for {snapshot_date} has no rows; nothing was written")
    write_dates(dated, root, fmt)
    return df.sparkSession.read.format(fmt).load(root).where(F.col("snapshot_date") == F.lit(snapshot_date))
