"""The stored report: each of its tables equals the chart computed from the vehicles themselves."""

from __future__ import annotations

import tempfile

import pytest

from tests.compare import assert_same_rows
from voltaic.plans import queries, report
from voltaic.sources.tables import read_registrations, table_path


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stored_tables_equal_the_charts(spark, folder, request):
    vehicles = read_registrations(spark, table_path(request.getfixturevalue(folder), "registrations"))
    out = f"{tempfile.mkdtemp()}/report"
    manifest = {r["report_name"]: r["n_rows"] for r in report.build_report(vehicles, out).collect()}
    assert list(manifest) == list(report.REPORT)
    for name, chart in report.REPORT.items():
        stored, direct = report.read_report(spark, out, name), chart(vehicles)
        assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in direct.schema], name
        rows = stored.collect()
        assert manifest[name] == len(rows)
        assert_same_rows(rows, direct.collect(), name)


def test_report_of_an_empty_table_and_of_one_vehicle(spark, sf0001):
    vehicles = read_registrations(spark, table_path(sf0001, "registrations"))
    for few in (vehicles.limit(0), vehicles.where("dol_vehicle_id is not null").orderBy("dol_vehicle_id").limit(1)):
        few = few.checkpoint()
        for name, result in report.shared_results(few).items():
            assert_same_rows(result.collect(), report.REPORT[name](few).collect(), name)
