"""The command-line jobs, run in-process on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from voltaic.__main__ import _parser, run
from voltaic.plans.report import REPORT


def test_cli_jobs(spark, sf0001):
    work = tempfile.mkdtemp(prefix="voltaic-cli-")
    def t(name):
        return os.path.join(sf0001, f"{name}.parquet")

    out = run(spark, _parser().parse_args(["process", "--raw", t("raw_records"), "--out", f"{work}/processed"]))
    assert out["groups"] > 0
    out = run(spark, _parser().parse_args(["report", "--table", t("registrations"), "--out", f"{work}/report"]))
    assert set(out["tables"]) == set(REPORT)
    out = run(spark, _parser().parse_args(
        ["ingest", "--feed", t("feed_documents"), "--table", f"{work}/vehicles", "--rejects", f"{work}/rejects"]
    ))
    assert out["n_rows"] == spark.read.parquet(f"{work}/vehicles").count()
    out = run(spark, _parser().parse_args(
        ["upsert", "--feed", t("feed_documents"), "--table", f"{work}/vehicles"]
    ))
    assert out["rows"] > 0
    out = run(spark, _parser().parse_args(["history", "--snapshots", t("registration_snapshots"), "--out", f"{work}/history"]))
    assert spark.read.parquet(out["table"]).count() > 0
