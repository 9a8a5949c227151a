"""Physical plans: filters reach the scan, columns are pruned, no Python runs
in the report queries, and counting aggregates are partial before the shuffle."""

from __future__ import annotations

import pytest

from voltaic.plans import queries as q
from voltaic.plans.report import REPORT
from voltaic.sources.tables import read_raw_records, table_path
from voltaic.plans.process import threshold_counts


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_threshold_filter_is_pushed_and_columns_pruned(spark, sf001):
    df = threshold_counts(read_raw_records(spark, table_path(sf001, "raw_records")), 100)
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(some_column), GreaterThan(some_column,100)]" in plan
    assert "ReadSchema: struct<some_column:int,another_column:string>" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize("name", [n for n in REPORT if n != "range_series"])
def test_report_queries_stay_in_the_jvm(spark, sf001, name):
    plan = plan_of(getattr(q, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_make_counts_reads_one_column(spark, sf001):
    plan = plan_of(q.make_counts(spark, sf001))
    assert "ReadSchema: struct<make:string>" in plan
    assert "PushedFilters: [IsNotNull(make)]" in plan


LAZY_QUERIES = [
    "make_counts", "model_year_counts", "vehicle_type_shares", "eligibility_counts",
     "points_year_range", "points_year_range_price", "pair_points",
    "preview_rows", "correlation_matrix", "make_model_rollup", "make_model_type_rollup",
    "range_histogram", "pair_histograms", "range_box_stats_by_make", "range_box_outliers_by_make",
    "range_density", "range_density_by_type", "approx_distinct_vins_by_county", "approx_range_quantiles_by_make",
    "approx_top_vins", "range_imputation", "validate_feed_documents",
    "read_feed_envelopes",
    "flatten_raw_details", "raw_details_key_counts",
    "snapshot_as_of_query", "snapshot_changes_query",
    "reload_differences_query",
]


def test_range_series_broadcasts_only_partition_offsets(spark, sf001):
    df = q.range_series(spark, sf001)
    plan = plan_of(df)
    assert plan.count("BroadcastExchange") == 1
    assert "Window" not in plan.split("BroadcastExchange")[0]
