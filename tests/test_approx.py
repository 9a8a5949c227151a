"""Approximate queries stay inside their stated error, checked against exact
answers computed on the same table, and imputation beats a global baseline
on held-out vehicles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voltaic.operators.impute import estimate_missing
from voltaic.plans import queries as q
from voltaic.sources.tables import read_registrations, table_path


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_within_five_percent(spark, base):
    v = read_registrations(spark, table_path(base, "registrations"))
    exact = {r["county"]: r["n"] for r in v.groupBy("county").agg(F.count_distinct("vin").alias("n")).collect()}
    approx = {r["county"]: r["approx_vins"] for r in q.approx_distinct_vins_by_county(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for county, n in exact.items():
        assert (approx[county] == 0) == (n == 0)
        assert abs(approx[county] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, base):
    v = read_registrations(spark, table_path(base, "registrations")).where(
        F.col("make").isNotNull() & F.col("electric_range").isNotNull()
    )
    values = {}
    for r in v.select("make", "electric_range").collect():
        values.setdefault(r["make"], []).append(r["electric_range"])
    got = q.approx_range_quantiles_by_make(spark, base).collect()
    assert {r["make"] for r in got} == set(values)
    for r in got:
        xs = values[r["make"]]
        n = len(xs)
        assert r["n"] == n
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            val = r[name]
            assert val in xs
            assert sum(x < val for x in xs) <= p * n + 0.01 * n
            assert sum(x <= val for x in xs) >= p * n - 0.01 * n


def test_approx_top_vins(spark, base):
    v = read_registrations(spark, table_path(base, "registrations")).where(F.col("vin").isNotNull())
    exact = {r["vin"]: r["count"] for r in v.groupBy("vin").count().collect()}
    total = sum(exact.values())
    got = q.approx_top_vins(spark, base).collect()
    assert len(got) == min(20, len(exact))
    assert sorted(r["position"] for r in got) == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r["approx_n"] - exact[r["vin"]]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    listed = {r["vin"] for r in got}
    assert all(vin in listed for vin, n in exact.items() if n > twentieth + 0.002 * total)


def test_imputation_beats_global_median_on_held_out(spark, sf001):
    v = read_registrations(spark, table_path(sf001, "registrations"))
    known = v.where(F.col("electric_range") > 0)
    held = F.pmod(F.xxhash64("dol_vehicle_id", "vin"), F.lit(5)) == 0
    train, test = known.where(~held), known.where(held)
    cols = ["dol_vehicle_id", "vin", "make", "model", "model_year", "electric_vehicle_type", "electric_range"]
    est = estimate_missing(test.select(*cols), train).collect()
    assert len(est) == test.count()
    assert all(r["estimated_range"] is not None for r in est)
    median = train.approxQuantile("electric_range", [0.5], 0.0)[0]
    model_err = sum(abs(r["estimated_range"] - r["electric_range"]) for r in est) / len(est)
    base_err = sum(abs(median - r["electric_range"]) for r in est) / len(est)
    assert model_err < 0.5 * base_err


def test_range_imputation_covers_every_unresearched_row(spark, base):
    v = read_registrations(spark, table_path(base, "registrations"))
    out = q.range_imputation(spark, base)
    assert out.count() == v.where(F.col("electric_range") == 0).count()
    assert out.where(F.col("estimated_range").isNull()).count() == 0
