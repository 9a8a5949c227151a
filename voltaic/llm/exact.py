"""Exact deduplication as a stateful stream.

Documents arrive as (digest, id, locator) records in a landing folder.  A
streaming aggregation keyed by digest keeps, without expiry, the identifier that
stays, where its content lies and how many documents share it.  The state lives
in RocksDB on the executors' disks and is saved in the shared checkpoint folder,
so a restarted job continues where it stopped and later arrivals are compared
with everything seen before.

Equal digests are only a hint: the full bytes of all documents that share one
are compared, and a group whose bytes differ is split by text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.session import fresh_dir, store

_STATE = "spark.sql.streaming.stateStore."
#: State on disk, its memory bounded, and its files as large as their content.
_STATE_SETTINGS = {
    f"{_STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}rocksdb.allowFAllocate": "false",
}
_ARRIVAL = "digest string, doc_id bigint, locator string"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def land(docs: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Append the arrival records of ``docs`` to the landing ``folder``."""
    docs.select(
        digest(F.coalesce("text", F.lit(""))).alias("digest"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.input_file_name().alias("locator"),
    ).write.mode("append").parquet(folder)


def update_state(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Take in all new arrivals and return the groups known so far.

    ``state`` is a folder of this job: the stream's checkpoint and the groups
    that each micro-batch changed.  A replayed micro-batch overwrites its own
    part.  One row per digest: ``digest``, ``group_size``, ``keep_id`` (the
    greatest id) and ``locator`` of its content.
    """
    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/groups/batch={batch}")

    groups = (
        spark.readStream.schema(_ARRIVAL)
        .parquet(landing)
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "locator")).alias("kept"))
    )
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    try:
        for name, value in _STATE_SETTINGS.items():
            spark.conf.set(name, value)
        query = (
            groups.writeStream.outputMode("update")
            .option("checkpointLocation", f"{state}/checkpoint")
            .foreachBatch(save)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    query.awaitTermination()
    saved = spark.read.schema(
        "digest string, group_size bigint, kept struct<doc_id: bigint, locator: string>, batch int"
    ).parquet(f"{state}/groups")
    # A group only grows, so its largest record is its latest.
    latest = saved.groupBy("digest").agg(F.max(F.struct("group_size", "kept")).alias("latest"))
    return latest.select(
        "digest",
        F.col("latest.group_size").alias("group_size"),
        F.col("latest.kept.doc_id").alias("keep_id"),
        F.col("latest.kept.locator").alias("locator"),
    )


def _differing(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests that documents with different bytes share.

    Only documents with a hit are compared.  Each task first reduces a group to
    its least and greatest text, so a large group of copies never meets in one.
    """
    hits = docs.join(groups.where("group_size > 1").select("digest"), "digest")
    bounds = hits.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
    return bounds.where(F.col("least") != F.col("greatest")).select("digest")


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``doc_id``, ``digest``, ``keep_id``, ``group_size``
    and ``kept``.

    Texts are equal when their bytes are; null counts as empty.  Of equal texts
    the row with the greatest ``doc_id`` stays, null ids being the least.  Rows
    that share id and text are copies of one document: all of them carry
    ``kept``, and :func:`drop_duplicates` returns one.  Other columns of
    ``docs`` are ignored.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "exact")
    land(docs, f"{folder}/landing", digest)
    groups = update_state(spark, f"{folder}/landing", f"{folder}/state").select("digest", "group_size", "keep_id")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id"), digest(text).alias("digest"), text.alias("text"))
    differing = store(_differing(rows.select("digest", "text"), groups), f"{folder}/differing")
    alike = rows.select("doc_id", "digest").join(groups.join(differing, "digest", "left_anti"), "digest")
    suspects = rows.join(differing, "digest")
    by_text = suspects.groupBy("digest", "text").agg(
        F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id")
    )
    split = suspects.join(by_text, ["digest", "text"]).select("doc_id", "digest", "group_size", "keep_id")
    every = alike.select("doc_id", "digest", "group_size", "keep_id").unionByName(split)
    return every.select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one, so that added ones can't clash with them."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, in its own columns.  Of rows that share
    both id and text, or have the text and no id, any one stays."""
    keys = duplicate_groups(docs).groupBy("doc_id", "digest")
    folder = fresh_dir(docs.sparkSession, "copies")
    marked = keys.agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("not kept or n > 1")
    # Read back, their size is known, and a small table doesn't move the texts.
    marked = store(marked, f"{folder}/marked")
    digest = sha256(F.coalesce("d.text", F.lit("")))
    same = (digest == F.col("x.digest")) & F.col("d.doc_id").eqNullSafe(F.col("x.doc_id"))
    single = docs.alias("d").join(marked.alias("x"), same, "left_anti")
    tied = docs.alias("d").join(marked.where("kept").alias("x"), same, "left_semi").select(whole_row(docs))
    one = tied.groupBy("row.doc_id", F.coalesce("row.text", F.lit(""))).agg(F.first("row").alias("row"))
    # Stored first, so that the texts are on their way only once at a time.
    return single.unionByName(store(one.select("row.*"), f"{folder}/tied"))
