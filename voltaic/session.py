"""Locations a job may write to, taken from the session.

Intermediate and job-owned tables go under the shared folder the cluster
names in ``spark.checkpoint.dir``, never under a machine-local temporary
folder.  Each call gets a fresh sub-folder, so concurrent or repeated runs
never overwrite each other's work.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting to drop the shuffle files of a query as soon as it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for job ``name``."""
    return f"{shared_root(spark)}/voltaic/{name}/{uuid.uuid4().hex}"


@contextmanager
def options(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session options that hold for one block; what they were before comes back after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def store(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and read it back.

    What it shuffled is dropped once it is written, so that the steps of a long job
    don't fill the disks together.
    """
    with options(df.sparkSession, {_CLEANUP: "true"}):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
