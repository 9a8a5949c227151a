"""Jobs that store tables: ingest, process, snapshots, upsert and refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from voltaic.plans.process import process
from voltaic.plans.report import REPORT
from voltaic.schema import VEHICLE_COLUMNS
from voltaic.sinks import tables as sinks
from voltaic.sinks.tables import overwrite_table, write_snapshot
from voltaic.sources.tables import read_raw_records, read_registrations, read_table, table_path


def scratch() -> str:
    return tempfile.mkdtemp(prefix="voltaic-test-")


def test_table_replaced_from_its_own_rows(spark, sf001):
    work = scratch()
    v = read_registrations(spark, table_path(sf001, "registrations"))
    overwrite_table(v, f"{work}/t")
    overwrite_table(spark.read.parquet(f"{work}/t").where(F.col("make") == "VOLTARA"), f"{work}/t")
    assert spark.read.parquet(f"{work}/t").count() == v.where(F.col("make") == "VOLTARA").count() > 0


@pytest.mark.parametrize("fails_at", ["write", "first move", "second move"])
def test_failed_replacement_keeps_the_old_table(spark, monkeypatch, fails_at):
    work = scratch()
    overwrite_table(spark.range(5), f"{work}/t")
    new = spark.range(9)
    if fails_at == "write":
        new = new.select(F.raise_error(F.lit("made-up failure for the test")).alias("id"))
    moves, move = [], sinks._move

    def failing_move(session, source, target):
        moves.append(source)
        if fails_at == ("first move", "second move", None)[min(len(moves) - 1, 2)]:
            raise OSError("made-up failure for the test")
        move(session, source, target)

    monkeypatch.setattr(sinks, "_move", failing_move)
    with pytest.raises(Exception, match="made-up failure"):
        overwrite_table(new, f"{work}/t")
    assert spark.read.parquet(f"{work}/t").count() == 5


@pytest.mark.parametrize("lost_at", [1, 2, 3])
def test_table_is_whole_after_a_lost_writer(spark, monkeypatch, lost_at):
    class Lost(BaseException):
        """Ends the writer as a lost process does: nothing after it runs."""

    work = scratch()
    overwrite_table(spark.range(5), f"{work}/t")
    moves, move = [], sinks._move

    def ending_move(session, source, target):
        moves.append(source)
        if len(moves) == lost_at:
            raise Lost
        move(session, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_move", ending_move)
        try:
            overwrite_table(spark.range(9), f"{work}/t")
        except Lost:
            pass
    assert read_table(spark, f"{work}/t").count() == (5 if lost_at == 1 else 9)
    overwrite_table(spark.range(3), f"{work}/t")
    assert read_table(spark, f"{work}/t").count() == 3


def test_process_job(spark, sf001):
    out = f"{scratch()}/processed"
    raw = read_raw_records(spark, table_path(sf001, "raw_records"))
    stored = process(raw, out, 100)
    kept = raw.where(F.col("some_column") > 100).count()
    assert stored.agg(F.sum("count")).first()[0] == kept
    assert stored.columns == ["another_column", "count"]


def test_snapshot_rerun_replaces_only_its_date(spark, sf001):
    root = f"{scratch()}/snapshots"
    v = read_registrations(spark, table_path(sf001, "registrations")).select(*VEHICLE_COLUMNS)
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    write_snapshot(v.where(F.col("model_year") < 2025), root, d1, dt.datetime(2025, 1, 1, 6))
    write_snapshot(v, root, d2, dt.datetime(2025, 1, 2, 6))
    write_snapshot(v, root, d2, dt.datetime(2025, 1, 2, 9))
    stored = spark.read.parquet(root)
    by_date = {r["snapshot_date"]: r["count"] for r in stored.groupBy("snapshot_date").count().collect()}
    assert by_date == {d1: v.where(F.col("model_year") < 2025).count(), d2: v.count()}
    assert stored.where(F.col("snapshot_date") == d2).select("loaded_at").distinct().count() == 1


def test_report_with_a_failing_result_writes_nothing(spark, sf0001, monkeypatch):
    from voltaic.plans import report

    def broken(v):
        return v.select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))

    monkeypatch.setitem(report.REPORT, "broken", broken)
    out = f"{scratch()}/report"
    vehicles = read_registrations(spark, table_path(sf0001, "registrations"))
    with pytest.raises(Exception):
        report.build_report(vehicles, out)
    assert not os.path.exists(out)
