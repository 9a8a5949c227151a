"""Areas, county moves, repeated pages and large feed pages on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltaic.operators.areas import FILTERS, filter_cube, map_points, utility_counts
from voltaic.schema import VEHICLE_COLUMNS
from voltaic.sources.feed import read_envelopes, repeated_pages, validate_documents


def test_utilities_are_split_and_counted_once_per_vehicle(spark):
    rows = [("A||B",), ("B||A||B",), ("B||",), (None,), ("",)]
    got = utility_counts(spark.createDataFrame(rows, "electric_utility string")).collect()
    assert sorted(map(tuple, got)) == [("A", 2), ("B", 3)]


def test_map_points(spark):
    rows = [("POINT (-120.50 47)",), ("POINT (-120.5 47.0)",), ("POINT (-181 47)",), ("POINT (1 2)\n",), (None,)]
    got = map_points(spark.createDataFrame(rows, "vehicle_location string")).collect()
    assert {tuple(r) for r in got} == {(-120.5, 47.0, 2), (None, None, 3)}


def test_filter_cube_counts_every_subset(spark):
    rows = [("K", "M", 2020, "B", 1), ("K", "M", 2020, "B", 1), ("K", None, 2021, "B", None), (None, "M", 2020, "P", 1)]
    got = filter_cube(spark.createDataFrame(rows, "county string, make string, model_year int, electric_vehicle_type string, dol_vehicle_id long"))
    found = {tuple(r)[:5]: tuple(r)[5:] for r in got.collect()}
    for bits in range(16):
        names = [c for k, c in enumerate(FILTERS) if bits >> k & 1]
        keys = {tuple(r[k] if FILTERS[k] in names else None for k in range(4)) for r in rows}
        for key in keys:
            own = [r for r in rows if all(FILTERS[k] not in names or r[k] == key[k] for k in range(4))]
            want = len(own), len({r[4] for r in own} - {None})
            assert found.pop((",".join(names), *key)) == want
    assert not found


def test_filter_cube_expands_combinations_and_not_vehicles(spark, monkeypatch):
    """Made-up vehicles: 500 ids in one county, and one id in two."""
    rows = [("K", "M", 2020, "B", i) for i in range(500)] + [("P", "M", 2020, "B", 7)]
    vehicles = spark.createDataFrame(rows, "county string, make string, model_year int, electric_vehicle_type string, dol_vehicle_id long")
    expanded, cube = [], type(vehicles).cube

    def counted_cube(frame, *columns):
        expanded.append(frame.count())
        return cube(frame, *columns)

    monkeypatch.setattr(type(vehicles), "cube", counted_cube)
    found = {(r["filters"], r["county"]): (r["n"], r["n_vehicles"]) for r in filter_cube(vehicles).collect()}
    assert sum(expanded) == 4
    assert (found["", None], found["county", "K"], found["county", "P"]) == ((501, 500), (500, 500), (1, 1))


def _snapshots(spark, rows):
    frame = spark.createDataFrame(rows, "snapshot_date date, dol_vehicle_id long, county string")
    others = [F.lit(None).cast("string").alias(c) for c in VEHICLE_COLUMNS if c not in frame.columns]
    return frame.select("*", F.lit(dt.datetime(2025, 5, 1)).alias("loaded_at"), *others)


def _pages(spark, bodies):
    at = dt.datetime(2025, 1, 1)
    rows = [(k, f"u{k}", at, at, 200, body) for k, body in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "page_id long, source_url string, fetched_at timestamp, landed_at timestamp, http_status int, body string"
    )


def test_bodies_that_a_variant_cannot_hold(spark):
    bodies = ['{"a":1,"a":2,"data":[["x", 1], 5]}', '{"a":1,"a":2,"data":[["x"]', '{"a":1,"a":2}{}', '{"a":1,"a":2,"data":3}']
    docs = _pages(spark, bodies)
    got = {r["page_id"]: (r["reason"], r["n_rows"]) for r in validate_documents(docs).collect()}
    assert got == {0: (None, 2), 1: ("bad_json", None), 2: ("bad_json", None), 3: ("no_data", None)}
    assert [r["cells"] for r in read_envelopes(docs).orderBy("row_pos").collect()] == [["x", "1"], None]


def test_a_very_large_page_loads_all_rows(spark):
    row = F.lit('["' + "x" * 180 + '"]')
    body = F.concat(F.lit('{"data":['), F.array_join(F.array_repeat(row, 800_000), ","), F.lit("]}"))
    docs = _pages(spark, [None]).withColumn("body", body)
    assert validate_documents(docs).first()["n_rows"] == 800_000


def test_repeated_pages(spark):
    docs = _pages(spark, ["a", "b", "a", "a ", None, "a"]).withColumn("source_url", F.lit("u"))
    docs = docs.withColumn("source_url", F.when(F.col("page_id") == 5, "U").otherwise("u"))
    assert [tuple(r) for r in repeated_pages(docs).collect()] == [(2, "u", 0)]
