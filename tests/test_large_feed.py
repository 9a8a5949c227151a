"""One large feed document read in ranges, against the same body read as one page."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from voltaic.schema import FEED_DOCUMENT_SCHEMA
from voltaic.sources.feed import read_envelopes
from voltaic.sources.large_feed import BadFeedError, read_large_document


@pytest.fixture
def small_ranges(spark):
    """Files are read in ranges of 3,000 bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "3000"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _body(rows: int, indent: int | None = None) -> str:
    """A made-up feed whose texts are full of brackets, quotes and backslashes."""
    rng = random.Random(rows)
    cells = ["a]b", '"]"', "[[", "\\", '\\"', "é,]", "}", "x" * 400, "", None, 12, True, {"k": [1, "]"]}, [[2]]]
    data = [rng.choice([rng.choices(cells, k=rng.randint(0, 9))] * 9 + ["text", 5, None, {"a": 1}]) for _ in range(rows)]
    meta = {"view": {"columns": [["data", [1]], {"data": ["no"]}], "name": 'a "data":['}, "n": [1, 2]}
    return json.dumps({"meta": meta, "data": data, "after": [[1], {"b": "]"}]}, indent=indent, ensure_ascii=False)


@pytest.mark.parametrize("body", [_body(900), _body(300, 1), _body(1), _body(0), '{"data":[ ]}', ' {"data":[[1],[2]]} \n'])
def test_ranges_give_the_rows_of_the_page(spark, tmp_path, small_ranges, body):
    (tmp_path / "feed.json").write_text(body, encoding="utf-8")
    now = dt.datetime(2025, 4, 1)
    page = spark.createDataFrame([(0, "u", now, now, 200, body)], FEED_DOCUMENT_SCHEMA)
    want = sorted(map(tuple, read_envelopes(page).collect()))
    for piece in (700, 1_000_000):
        got = read_large_document(spark, str(tmp_path / "feed.json"), piece)
        assert sorted(map(tuple, got.collect())) == want
    assert len(want) == len(json.loads(body)["data"])


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        ('{"data":[[1]]} x', "bad_json"), ('{"data":[[1]]}]', "bad_json"), ('{"data":[[1],[2]', "bad_json"),
        ('[{"data":[[1]]}]', "bad_json"), ('{"rows":[[1]]}', "no_data"), ('{"data":{"a":[1]}}', "no_data"), ("", "bad_json"),
    ],
)
def test_documents_that_are_not_a_feed(spark, tmp_path, small_ranges, body, reason):
    (tmp_path / "feed.json").write_text(body)
    with pytest.raises(BadFeedError, match=reason):
        read_large_document(spark, str(tmp_path / "feed.json"))


@pytest.mark.parametrize("data", ["[1],,[2]", "[1],", ",[1]", "[1] [2]", "[nope]"])
def test_broken_rows_fail_the_job(spark, tmp_path, small_ranges, data):
    (tmp_path / "feed.json").write_text('{"data":[%s]}' % data)
    with pytest.raises(Exception, match="not valid JSON"):
        read_large_document(spark, str(tmp_path / "feed.json"), 2).collect()
