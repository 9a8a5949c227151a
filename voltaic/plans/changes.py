"""The incremental load: keep the vehicle table current from newly landed pages.

A run parses only pages whose body changed.  The table is kept in parts: every
run adds the rows of the new and changed pages as a part of its own, and a small
table of current pages tells in which part each URL's rows lie.  Replacing that
table is what makes a run visible, so a run that stops early changes nothing and
can be repeated.  Rows of unchanged pages are neither read nor written.

A root folder holds ``vehicles`` and ``rejects`` (by part) and ``pages``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.operators.ingest import accepted_rows, classify_rows, rejected_rows
from voltaic.schema import VEHICLE_COLUMNS
from voltaic.session import fresh_dir
from voltaic.sinks.tables import overwrite_table
from voltaic.sources.feed import OK_STATUS, envelope_rows, only_pages, parse_documents
from voltaic.sources.tables import read_table

#: Per URL: its current document and digest, the page and part that hold its rows,
#: how many there are, and the last page that any run has seen.
PAGES = (
    "source_url string, page_id bigint, fetched_at timestamp, digest string, rows_page bigint, part string,"
    " n_rows bigint, last_page bigint"
)


def _current_pages(spark: SparkSession, root: str) -> DataFrame:
    try:
        return read_table(spark, f"{root}/pages")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PAGES)


def _history(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """What every document did to its URL, in landing order, after what was stored.

    Only metadata and digests of bodies are shuffled.
    """
    landed = docs.select(
        "source_url", "page_id", "fetched_at", "landed_at", F.lit(False).alias("stored"),
        (F.col("http_status") == OK_STATUS).alias("good"), F.sha2("body", 256).alias("digest"),
    )
    before = pages.select(
        "source_url", "page_id", "fetched_at", F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(True).alias("stored"), F.lit(True).alias("good"), "digest",
    )
    order = Window.partitionBy("source_url").orderBy(F.desc("stored"), "landed_at", "page_id")
    current = F.max(F.when(F.col("good"), F.struct("fetched_at", "page_id", "digest"))).over(order)
    previous = F.lag("current").over(order)
    action = (
        F.when(~F.col("good"), "failed")
        .when(F.col("previous").isNull(), "new")
        .when(F.col("current.page_id") == F.col("previous.page_id"), "stale")
        .when(F.col("current.digest").eqNullSafe(F.col("previous.digest")), "unchanged")
        .otherwise("changed")
    )
    steps = landed.unionByName(before).withColumn("current", current).withColumn("previous", previous)
    steps = steps.withColumn("action", F.when(~F.col("stored"), action))
    # The page whose rows the URL has now: the last one that brought a body.
    brought = F.when(F.col("stored") | F.col("action").isin("new", "changed"), F.col("page_id"))
    last = F.lead("page_id").over(order).isNull()
    return steps.withColumn("brought", F.last(brought, ignorenulls=True).over(order)).withColumn("last", last)


def load_changes(docs: DataFrame, root: str) -> DataFrame:
    """Bring the vehicle table under ``root`` up to date with newly landed ``docs``.

    Documents up to the last one of earlier runs are skipped, so landed pages can be
    passed whole.  One row per new document: ``page_id``, ``source_url``, ``action``
    and ``n_rows``, the rows that the table has for the URL once it has landed.
    ``action`` is ``failed`` (its status), ``new`` (the URL's first good document),
    ``stale`` (an older fetch than the current document), ``unchanged`` (the same
    body) or ``changed``.
    """
    spark, part, work = docs.sparkSession, uuid.uuid4().hex, fresh_dir(docs.sparkSession, "changes")
    pages = _current_pages(spark, root)
    last_page = pages.agg(F.max("last_page")).first()[0]
    if last_page is not None:
        docs = docs.where(F.col("page_id") > last_page)
    _history(docs, pages).write.parquet(f"{work}/history")
    history = spark.read.parquet(f"{work}/history")

    changed = history.where(F.col("action").isin("new", "changed")).select("page_id")
    sent = only_pages(docs, changed)
    parsed = parse_documents(docs.join(changed, "page_id") if sent is None else sent)
    classify_rows(envelope_rows(parsed)).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")

    # Stored pages that are still current keep their part.
    kept = pages.select(F.col("page_id").alias("brought"), "rows_page", "part", "n_rows")
    counted = rows.groupBy("page_id").agg(F.count_if(F.col("reason").isNull()).alias("n_rows"))
    added = changed.join(counted, "page_id", "left").select(
        F.col("page_id").alias("brought"), F.col("page_id").alias("rows_page"), F.lit(part).alias("part"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
    )
    # Stored, as the result is read after the table of current pages is replaced.
    history.join(kept.unionByName(added), "brought", "left").write.parquet(f"{work}/placed")
    placed = spark.read.parquet(f"{work}/placed")
    current = placed.where(F.col("last") & F.col("current").isNotNull())
    final = current.where(F.col("part") == part).select(F.col("rows_page").alias("page_id"))
    stored = rows.join(final, "page_id")
    accepted_rows(stored, ["page_id"]).write.parquet(f"{root}/vehicles/part={part}")
    rejected_rows(stored).write.parquet(f"{root}/rejects/part={part}")
    seen = history.agg(F.max("page_id")).first()[0]
    newest = max((page for page in (last_page, seen) if page is not None), default=None)
    if newest is not None:
        state = current.select(
            "source_url", "current.page_id", "current.fetched_at", "current.digest", "rows_page", "part", "n_rows",
            F.lit(newest).cast("long").alias("last_page"),
        )
        overwrite_table(state, f"{root}/pages")
    results = placed.where(~F.col("stored"))
    return results.select("page_id", "source_url", "action", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def _current_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    pages = _current_pages(spark, root).select("part", F.col("rows_page").alias("page_id"))
    return spark.read.parquet(f"{root}/{table}").join(pages, ["part", "page_id"])


def current_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle table that :func:`load_changes` keeps under ``root``."""
    return _current_rows(spark, root, "vehicles").select(*VEHICLE_COLUMNS)


def current_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows of the current pages, with their reason."""
    return _current_rows(spark, root, "rejects").drop("part")
