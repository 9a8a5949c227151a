"""The incremental load against a plain replay of the landed pages."""

from __future__ import annotations

import pytest
from voltaic.plans.changes import  load_changes
from voltaic.session import fresh_dir


def _results(frame):
    return {row["page_id"]: tuple(row)[1:] for row in frame.collect()}


def test_an_empty_feed_gives_an_empty_table(spark, sf0001):
    polls = spark.read.parquet(f"{sf0001}/feed_polls.parquet").where("false")
    assert load_changes(polls, fresh_dir(spark, "changes-test")).count() == 0
