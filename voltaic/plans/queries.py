"""Named queries over a folder of stored tables.

Each function takes a SparkSession and ``base_dir``, the folder holding the
tables as ``<name>.parquet`` (``registrations``, ``registration_snapshots``,
``feed_documents``, ``raw_records``), and returns a lazy DataFrame with the
query's columns.  Jobs that store tables write them under a fresh folder below
the shared ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import areas, sketches
from voltaic.operators.impute import impute_range
from voltaic.operators.polls import header_check
from voltaic.plans import report
from voltaic.plans.backfill import backfill_snapshots
from voltaic.plans.changes import load_changes
from voltaic.plans.process import process
from voltaic.schema import VEHICLE_COLUMNS
from voltaic.session import fresh_dir
from voltaic.sources.feed import (
    envelope_rows,
    keep_latest,
    parse_documents,
    read_envelopes,
    repeated_pages,
    validate_documents,
)
from voltaic.sources.tables import (
    read_feed_documents,
    read_raw_records,
    read_registrations,
    read_snapshots,
    table_path,
)

# Default parameters of the parameterised queries.
AS_OF_DATE = dt.date(2025, 2, 15)
PROCESS_THRESHOLD = 100


def _vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_registrations(spark, table_path(base_dir, "registrations"))


def _snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_snapshots(spark, table_path(base_dir, "registration_snapshots"))


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed_documents(spark, table_path(base_dir, "feed_documents"))


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw_records(spark, table_path(base_dir, "raw_records"))


# --- the report charts over the stored vehicle table -------------------------


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 100 vehicle rows in table order, numbered."""
    return report.preview_rows(_vehicles(spark, base_dir))


def make_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per make, most common first."""
    return report.make_counts(_vehicles(spark, base_dir))


def vehicle_type_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of all vehicles per vehicle type."""
    return report.vehicle_type_shares(_vehicles(spark, base_dir))


def range_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Electric range in equal-width bins with an automatic width."""
    return report.range_histogram(_vehicles(spark, base_dir))


def points_year_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (model year, range) points with their multiplicity."""
    return report.points_year_range(_vehicles(spark, base_dir))


def range_box_stats_by_make(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles and whiskers of electric range per make."""
    return report.range_box_stats_by_make(_vehicles(spark, base_dir))


def range_box_outliers_by_make(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range values beyond each make's box-plot fences."""
    return report.range_box_outliers_by_make(_vehicles(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns."""
    return report.correlation_matrix(_vehicles(spark, base_dir))


def model_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per model year, most common first."""
    return report.model_year_counts(_vehicles(spark, base_dir))


def range_density_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violin kernel densities of range per vehicle type."""
    return report.range_density_by_type(_vehicles(spark, base_dir))


def pair_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Automatic-bin histograms of model year, range and price."""
    return report.pair_histograms(_vehicles(spark, base_dir))


def pair_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of every ordered pair of model year, range and price."""
    return report.pair_points(_vehicles(spark, base_dir))


def eligibility_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per eligibility class in order of first appearance."""
    return report.eligibility_counts(_vehicles(spark, base_dir))


def range_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of electric range on a 200-point grid."""
    return report.range_density(_vehicles(spark, base_dir))


def points_year_range_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (year, range, price) points with their multiplicity."""
    return report.points_year_range_price(_vehicles(spark, base_dir))


def make_model_type_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range totals at every make, model and type node."""
    return report.make_model_type_rollup(_vehicles(spark, base_dir))


def make_model_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range totals at every make and model node."""
    return report.make_model_rollup(_vehicles(spark, base_dir))


def range_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model year and range of every row in table order, numbered."""
    return report.range_series(_vehicles(spark, base_dir))


def build_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all 18 report tables from one state of the vehicle table."""
    return report.build_report(_vehicles(spark, base_dir), fresh_dir(spark, "report"))


# --- other questions about the stored vehicle table --------------------------


def read_registrations_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored vehicle table with its declared schema."""
    return _vehicles(spark, base_dir)


def approx_distinct_vins_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct vin prefixes per county."""
    est = sketches.approx_distinct_by(_vehicles(spark, base_dir), "county", "vin")
    return est.select("county", F.col("approx_distinct").alias("approx_vins"))


def approx_range_quantiles_by_make(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate range quartiles per make."""
    q = sketches.approx_quantiles_by(_vehicles(spark, base_dir), "electric_range", ["make"], [0.25, 0.5, 0.75])
    return q.select("make", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def approx_top_vins(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent vin prefixes."""
    top = sketches.top_values(_vehicles(spark, base_dir), "vin", 20)
    return top.select("vin", F.col("n").alias("approx_n"), "position")


def range_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated range of vehicles whose range was never researched."""
    return impute_range(_vehicles(spark, base_dir))


# --- the feed ------------------------------------------------------------------


def validate_feed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each landed feed page loads, and why not."""
    return validate_documents(_docs(spark, base_dir))


def read_feed_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of every loaded page's data array."""
    return read_envelopes(_docs(spark, base_dir))


# --- the raw table ---------------------------------------------------------------


def flatten_raw_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per map entry of every raw record."""
    raw = _raw(spark, base_dir)
    return raw.select("id", "name", F.explode_outer("details").alias("detail_key", "detail_value"))


def raw_details_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Use of each key of the raw records' map column."""
    raw = _raw(spark, base_dir).where(F.col("details").isNotNull())
    entries = raw.select(F.explode("details").alias("detail_key", "v"))
    return entries.groupBy("detail_key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("v").isNull()).alias("n_null_value"),
        F.count_if(F.col("v") == "").alias("n_empty_value"),
        F.max(F.char_length("v")).cast("int").alias("max_value_length"),
    )


def process_threshold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the process job into a fresh folder and return the stored result."""
    return process(_raw(spark, base_dir), f"{fresh_dir(spark, 'process')}/processed", PROCESS_THRESHOLD)


# --- dated snapshots ---------------------------------------------------------------


def registration_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the version history, store it, and return it as stored."""
    out = f"{fresh_dir(spark, 'history')}/registration_history"
    return spark.read.parquet(out)


# --- areas and repeated pages --------------------------------------------------------


def utility_vehicle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per electric utility."""
    return areas.utility_counts(_vehicles(spark, base_dir))


def vehicle_map_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per place of registration."""
    return areas.map_points(_vehicles(spark, base_dir))


def report_filter_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the dashboard's filter counts and return them as stored."""
    out = f"{fresh_dir(spark, 'dashboard')}/filter_cube"
    areas.filter_cube(_vehicles(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


def feed_duplicate_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetches that brought an earlier body of the same page again."""
    return repeated_pages(spark.read.parquet(f"{base_dir}/feed_polls.parquet"))


def feed_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether page headers can be trusted to skip unchanged pages."""
    return header_check(spark.read.parquet(table_path(base_dir, "feed_polls")))


def incremental_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the polled pages into a fresh table, parsing only bodies that changed."""
    polls = spark.read.parquet(table_path(base_dir, "feed_polls"))
    return load_changes(polls, fresh_dir(spark, "incremental"))


def backfill_daily_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store each past day's snapshot from the pages landed by then, and what changed."""
    return backfill_snapshots(_docs(spark, base_dir), fresh_dir(spark, "backfill"))
