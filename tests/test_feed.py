"""Feed validation, unnesting and typing on small documents built here.

The documents are made up for the tests: positional rows with eight
metadata cells, the 17 vehicle cells and a trailing ignored cell.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from voltaic.schema import FEED_DOCUMENT_SCHEMA
from voltaic.sources.feed import read_envelopes, validate_documents

T0 = dt.datetime(2025, 4, 1, 0, 0)


def vehicle_row(dol="4385", year="2020", rng="250", msrp="0", district="", extra=True):
    meta = ["m0", "m1", 0, 0, None, 0, None, "{ }"]
    payload = ["TESTVIN001", "Adams", "Aberdeen", "WA", "01731", year, "ACURA", "ZDX", "BEV", "Eligible",
               rng, msrp, district, dol, "POINT (-122.5 47.25)", "UTILITY 1||PUD 1", "01001020100"]
    return meta + payload + (["ignored"] if extra else [])


def doc(page_id, url, hours, status, body):
    return (page_id, url, T0 + dt.timedelta(hours=hours), T0 + dt.timedelta(hours=hours, minutes=1), status, body)


@pytest.fixture(scope="module")
def docs(spark):
    good = json.dumps({"meta": {"view": 1}, "data": [vehicle_row(), vehicle_row(dol="007", year=" 2021 ")]})
    rows = [
        doc(1, "u1", 0, 200, json.dumps({"data": [vehicle_row(dol="1")]})),  # superseded by page 2
        doc(2, "u1", 5, 200, good),
        doc(3, "u1", 9, 500, "<html>error</html>"),  # a later failure does not supersede
        doc(4, "u2", 1, 200, '{"data": [["a"]'),  # truncated body
        doc(5, "u3", 1, 200, json.dumps({"meta": 1})),
        doc(6, "u4", 1, 200, json.dumps({"data": []})),
        doc(7, "u5", 1, 200, json.dumps({"data": "nope"})),
        doc(8, "u6", 1, 200, json.dumps([{"data": []}])),
        doc(9, "u7", 1, 200, None),
        doc(10, "u8", 1, 200, json.dumps({"data": [vehicle_row(year="N/A"), vehicle_row(extra=False)[:24], "scalar", vehicle_row(rng="12.0", msrp="1,000")]})),
    ]
    return spark.createDataFrame(rows, FEED_DOCUMENT_SCHEMA)


def test_validation_reasons(docs):
    got = {r["page_id"]: (r["loaded"], r["reason"], r["n_rows"]) for r in validate_documents(docs).collect()}
    assert got == {
        1: (False, "superseded", None),
        2: (True, None, 2),
        3: (False, "http_status", None),
        4: (False, "bad_json", None),
        5: (False, "no_data", None),
        6: (True, None, 0),
        7: (False, "no_data", None),
        8: (False, "bad_json", None),
        9: (False, "bad_json", None),
        10: (True, None, 4),
    }


def test_envelope_cells_as_text(docs):
    rows = {(r["page_id"], r["row_pos"]): r for r in read_envelopes(docs).collect()}
    assert set(rows) == {(2, 0), (2, 1), (10, 0), (10, 1), (10, 2), (10, 3)}
    cells = rows[(2, 0)]["cells"]
    assert rows[(2, 0)]["n_cells"] == 26
    assert cells[:8] == ["m0", "m1", "0", "0", None, "0", None, "{ }"]
    assert cells[8] == "TESTVIN001" and cells[12] == "01731" and cells[20] == ""
    assert rows[(10, 2)]["cells"] is None and rows[(10, 2)]["n_cells"] is None
    assert rows[(10, 1)]["n_cells"] == 24


def test_page_bodies_are_never_shuffled(spark, docs):
    """Also when the list of latest pages is too large to broadcast."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "-1")
        for result in (read_envelopes(docs), validate_documents(docs)):
            text = result._jdf.queryExecution().explainString(
                spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
            )
            exchanges = [part for part in text.split("\n\n") if ") Exchange" in part.split("\n")[0]]
            assert exchanges and not any(re.search(r"\b(body|_rows|_data)#", part) for part in exchanges)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def test_a_body_is_one_whole_json_object(spark):
    # Made-up bodies: text after the object, several objects, numbers JSON doesn't have.
    long = '{"data": [["%s"]], "data": [["b"], ["c"]]}' % ("x" * 100)
    bodies = {
        '{"data":[["a"]]} \n': None, long: None, '{"data":[]} x': "bad_json", '{"data":[[1]]}]': "bad_json",
        '{"data":[["a"]]} {"data":[]}': "bad_json", '{"data":[["a"]]},{"data":[]}': "bad_json",
        '{"data":[[NaN]]}': "bad_json", '{"data":[]}],1]': "bad_json", "[]": "bad_json", "": "bad_json",
        '{"data":[[1]], "data":[[2]]} x': "bad_json", '{"data":[[1]], "data":[[NaN]]}': "bad_json",
    }
    docs = spark.createDataFrame([doc(i, f"u{i}", 0, 200, body) for i, body in enumerate(bodies)], FEED_DOCUMENT_SCHEMA)
    got = {row["page_id"]: row["reason"] for row in validate_documents(docs).collect()}
    assert {body: got[i] for i, body in enumerate(bodies)} == bodies
