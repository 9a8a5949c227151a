"""Read stored tables by path.

Tables are addressed by folder or file path and read with a declared schema,
so Spark skips schema inference and every column keeps its declared type.
Readers return lazy DataFrames: filters and projections applied later are
pushed into the Parquet scan by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from voltaic.schema import (
    FEED_DOCUMENT_SCHEMA,
    RAW_RECORD_SCHEMA,
    SNAPSHOT_SCHEMA,
    VEHICLE_SCHEMA,
)
from voltaic.sinks.tables import FILE_FORMATS, recover_table


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read the current state of a table by path in format ``fmt``."""
    if fmt in FILE_FORMATS:
        recover_table(spark, path)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_registrations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stored vehicle table with its declared 17-column schema."""
    return read_table(spark, path, fmt, VEHICLE_SCHEMA)


def read_snapshots(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Dated loads of the vehicle table: snapshot_date, loaded_at, 17 columns."""
    return read_table(spark, path, fmt, SNAPSHOT_SCHEMA)


def read_feed_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed feed pages: page_id, source_url, fetched_at, landed_at, http_status, body."""
    return read_table(spark, path, fmt, FEED_DOCUMENT_SCHEMA)


def read_raw_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw table with its map column."""
    return read_table(spark, path, fmt, RAW_RECORD_SCHEMA)
