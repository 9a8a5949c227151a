"""Jobs over pages that are fetched again and again: backfill, header check, restore."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from voltaic.operators.polls import header_check
from voltaic.plans.restore import restore_table
from voltaic.sources.tables import read_registrations, read_snapshots, table_path


def test_header_check_counts_pairs(spark):
    # Made-up fetches: an unchanged page, a missed update, a new ETag for nothing, a wrong count.
    one, two = '{"data": [["a"]]}', '{"data": [["a"], ["b"]]}'
    fetches = [("x", 1, 200, "e1", 1, one), ("x", 2, 200, "e1", 1, one), ("x", 3, 200, "e1", 2, two),
               ("x", 4, 503, None, None, None), ("x", 5, 200, "e2", 7, two), ("y", 1, 200, None, None, None)]
    day = lambda n: dt.datetime(2025, 1, n)
    polls = spark.createDataFrame(
        [(i, u, day(n), day(n), s, e, c, b) for i, (u, n, s, e, c, b) in enumerate(fetches)],
        "page_id bigint, source_url string, fetched_at timestamp, landed_at timestamp, http_status int, "
        "etag string, row_count int, body string",
    )
    got = {r[0]: tuple(r[1:]) for r in header_check(polls).collect()}
    assert got == {"x": (4, 2, 1, 1, 1), "y": (1, 0, 0, 0, 0)}


def test_restore_and_repeat(spark, sf0001):
    table = tempfile.mkdtemp(prefix="voltaic-restore-") + "/vehicles"
    read_registrations(spark, table_path(sf0001, "registrations")).write.parquet(table)
    snapshots = read_snapshots(spark, table_path(sf0001, "registration_snapshots"))
    first = restore_table(snapshots, table, dt.date(2025, 2, 15)).first()
    again = restore_table(snapshots, table, dt.date(2025, 2, 15)).first()
    assert first["n_after"] == again["n_before"] == again["n_after"] == spark.read.parquet(table).count() > 0
    assert (again["n_removed"], again["n_added"], again["n_changed"]) == (0, 0, 0) and again["n_same"] > 0
    assert restore_table(snapshots, table, dt.date(1990, 1, 1)).count() == 0
    assert spark.read.parquet(table).count() == first["n_after"]
