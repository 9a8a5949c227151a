"""Rebuild the daily snapshots of past days from the feed pages that had landed by then.

A page is current from the day it lands until a later fetch of its URL has landed.
So every body is parsed once, its rows are dealt to the days of that span, and one
write stores all days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.operators.history import ID, snapshot_changes
from voltaic.operators.ingest import classify_rows
from voltaic.operators.ordering import with_earlier_max
from voltaic.schema import VEHICLE_COLUMNS
from voltaic.sinks.tables import write_dates
from voltaic.sources.feed import OK_STATUS, envelope_rows, parse_documents
from voltaic.sources.tables import read_snapshots


def _utc_day(time: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")


def page_days(docs: DataFrame) -> DataFrame:
    """``page_id`` and each ``snapshot_date`` at whose end it is its URL's latest good fetch.

    Dates are the days on which documents landed.  Only metadata is read.
    """
    newest_first = ["source_url", "_fetched", "_page"]
    good = docs.where(F.col("http_status") == OK_STATUS).select(
        "page_id",
        "source_url",
        (-F.unix_micros("fetched_at")).alias("_fetched"),
        (-F.col("page_id")).alias("_page"),
        _utc_day(F.col("landed_at")).alias("landed"),
    )
    # Of all newer fetches of the URL, the first to land ends the page's span.
    good = good.withColumn("_end", F.struct("source_url", (-F.col("landed")).alias("day")))
    spans = with_earlier_max(good, newest_first, "_end", "_newer").select(
        "page_id", "landed", F.when(F.col("_newer.source_url") == F.col("source_url"), -F.col("_newer.day")).alias("until")
    )
    # One row per day, so this table is bounded by the calendar.
    days = F.broadcast(docs.select(_utc_day(F.col("landed_at")).alias("day")).distinct())
    current = (F.col("day") >= F.col("landed")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    return spans.join(days, current).select("page_id", F.date_from_unix_date("day").alias("snapshot_date"))


def backfill_snapshots(docs: DataFrame, root: str) -> DataFrame:
    """Store the snapshot of every day on which documents landed, under ``root``.

    A day's snapshot holds the accepted rows of the pages current at its end.  Running
    it again replaces the same dates.  A day without accepted rows stores nothing.
    Returns per stored date: ``snapshot_date, n_rows, n_rejected`` and the vehicle ids
    ``n_added``, ``n_removed`` and ``n_changed`` since the stored date before it.
    """
    spark = docs.sparkSession
    classified = classify_rows(envelope_rows(parse_documents(docs))).checkpoint()
    dated = classified.join(page_days(docs).checkpoint(), "page_id")
    accepted = F.col("reason").isNull()
    vehicles = [F.col(c).cast("long").alias(c) if c == ID else F.col(c) for c in VEHICLE_COLUMNS]
    write_dates(
        dated.where(accepted).select("snapshot_date", F.current_timestamp().alias("loaded_at"), *vehicles), root
    )
    stored = read_snapshots(spark, root)
    loads = dated.groupBy("snapshot_date").agg(
        F.count_if(accepted).alias("n_rows"), F.count_if(~accepted).alias("n_rejected")
    )
    changes = snapshot_changes(stored).groupBy(F.col("to_date").alias("snapshot_date")).agg(
        *[F.count_if(F.col("change") == change).alias(f"n_{change}") for change in ("added", "removed", "changed")]
    )
    first = stored.agg(F.min("snapshot_date")).first()[0]
    n_first = stored.where((F.col("snapshot_date") == F.lit(first)) & F.col(ID).isNotNull()).select(ID).distinct().count()
    n_added = F.when(F.col("snapshot_date") == F.lit(first), F.lit(n_first)).otherwise(F.coalesce("n_added", F.lit(0)))
    return loads.where("n_rows > 0").join(changes, "snapshot_date", "left").select(
        "snapshot_date",
        "n_rows",
        "n_rejected",
        n_added.cast("long").alias("n_added"),
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_changed", F.lit(0)).cast("long").alias("n_changed"),
    )
