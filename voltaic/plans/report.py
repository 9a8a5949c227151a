"""The report: the preview and every chart table computed from one table state.

Each result is a lazy DataFrame built by an operator.  With ``weight``, a chart
takes rows that stand for as many vehicles as that column says.

:func:`build_report` reads the vehicles once into counts per combination of the
charts' columns, and computes every chart from the smallest table of counts that
holds its columns.  It stores all results under one run folder and writes a manifest
last, so a run is visible to readers only once every result is stored.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from voltaic.operators import counts, density, distributions, hierarchy, ordering, points, summary
from voltaic.schema import NUMERIC_COLUMNS, VEHICLE_COLUMNS

PAIR_COLUMNS = ["model_year", "electric_range", "base_msrp"]
PREVIEW_ROWS = 100


def preview_rows(v: DataFrame) -> DataFrame:
    """The first 100 rows in table order, with position."""
    return ordering.preview(v, ordering.vehicle_table_order(), PREVIEW_ROWS)


def make_counts(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 1: vehicles per make, most common first."""
    return counts.value_counts(v, "make", weight=weight)


def vehicle_type_shares(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 2: count and share of all vehicles per vehicle type."""
    return counts.shares(v, "electric_vehicle_type", weight=weight)


def range_histogram(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 3: electric range in equal-width bins with an automatic width."""
    return distributions.auto_histogram(v, "electric_range", weight=weight)


def points_year_range(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 4: (model year, range) points with multiplicity."""
    return points.points(v, ["model_year", "electric_range"], weight=weight)


def range_box_stats_by_make(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 5: quartiles and whiskers of range per make."""
    return distributions.box_stats(v, "electric_range", ["make"], weight=weight)


def range_box_outliers_by_make(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 5: range values beyond each make's fences."""
    return distributions.box_outliers(v, "electric_range", ["make"], weight=weight)


def correlation_matrix(v: DataFrame) -> DataFrame:
    """Chart 6: Pearson matrix of the numeric columns."""
    return summary.corr_matrix(v, NUMERIC_COLUMNS)


def model_year_counts(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 7: vehicles per model year."""
    return counts.value_counts(v, "model_year", weight=weight)


def range_density_by_type(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 8: violin densities of range per vehicle type."""
    return density.violin_kde(v, "electric_range", ["electric_vehicle_type"], weight=weight)


def pair_histograms(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 9, diagonal: automatic-bin histograms of year, range and price."""
    return distributions.auto_bin_histograms(v, PAIR_COLUMNS, weight=weight)


def pair_points(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 9, off the diagonal: points of each ordered column pair."""
    return points.pair_points(v, PAIR_COLUMNS, weight=weight)


def eligibility_counts(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 10: vehicles per eligibility class in order of first appearance."""
    return counts.first_seen_counts(v, "cafv_eligibility", "dol_vehicle_id", weight=weight)


def range_density(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 11: Gaussian kernel density of range on a 200-point grid."""
    return density.kde(v, "electric_range", weight=weight)


def points_year_range_price(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 12: (year, range, price) points with multiplicity."""
    return points.points(v, ["model_year", "electric_range", "base_msrp"], weight=weight)


def make_model_type_rollup(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 13: range totals at make, model and type nodes."""
    return hierarchy.rollup_tree(v, ["make", "model", "electric_vehicle_type"], "electric_range", weight=weight)


def make_model_rollup(v: DataFrame, weight: str | None = None) -> DataFrame:
    """Chart 14: range totals at make and model nodes."""
    return hierarchy.rollup_tree(v, ["make", "model"], "electric_range", weight=weight)


def range_series(v: DataFrame) -> DataFrame:
    """Chart 15: every row's (year, range) in table order, numbered."""
    return _series(_numbered(v))


def _numbered(v: DataFrame, whole: int = 0) -> DataFrame:
    return ordering.number_rows(
        v.select(*VEHICLE_COLUMNS),
        ordering.vehicle_table_order(),
        keep=["dol_vehicle_id", "model_year", "electric_range"],
        whole=whole,
    )


def _series(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        F.col("position").cast("long").alias("position"),
        F.col("dol_vehicle_id").cast("long").alias("dol_vehicle_id"),
        "model_year",
        "electric_range",
    )


# Every report result, in the order the report shows them.
REPORT: dict[str, Callable[..., DataFrame]] = {
    "preview_rows": preview_rows,
    "make_counts": make_counts,
    "vehicle_type_shares": vehicle_type_shares,
    "range_histogram": range_histogram,
    "points_year_range": points_year_range,
    "range_box_stats_by_make": range_box_stats_by_make,
    "range_box_outliers_by_make": range_box_outliers_by_make,
    "correlation_matrix": correlation_matrix,
    "model_year_counts": model_year_counts,
    "range_density_by_type": range_density_by_type,
    "pair_histograms": pair_histograms,
    "pair_points": pair_points,
    "eligibility_counts": eligibility_counts,
    "range_density": range_density,
    "points_year_range_price": points_year_range_price,
    "make_model_type_rollup": make_model_type_rollup,
    "make_model_rollup": make_model_rollup,
    "range_series": range_series,
}

MANIFEST = "manifest"


N_VEHICLES = "n_vehicles"

# Tables of counts by their columns, each summed up from the one before it.
COUNTED: dict[str, list[str]] = {
    "all": [
        "make", "model", "electric_vehicle_type", "cafv_eligibility",
        "model_year", "electric_range", "base_msrp", "legislative_district",
    ],
    "charts": ["make", "model", "electric_vehicle_type", "model_year", "electric_range", "base_msrp"],
    "ranges": ["make", "model", "electric_vehicle_type", "electric_range"],
}

# The table of counts that each chart is computed from.
COUNTED_FOR: dict[str, str] = {
    "make_counts": "ranges",
    "vehicle_type_shares": "ranges",
    "range_histogram": "ranges",
    "points_year_range": "charts",
    "range_box_stats_by_make": "ranges",
    "range_box_outliers_by_make": "ranges",
    "model_year_counts": "charts",
    "range_density_by_type": "ranges",
    "pair_histograms": "charts",
    "pair_points": "charts",
    "eligibility_counts": "all",
    "range_density": "ranges",
    "points_year_range_price": "charts",
    "make_model_type_rollup": "ranges",
    "make_model_rollup": "ranges",
}


def count_vehicles(vehicles: DataFrame) -> dict[str, DataFrame]:
    """The tables of ``COUNTED``, read from ``vehicles`` in one scan.

    The first also holds each group's least vehicle id and, as ``ids``, the figures
    that the correlation matrix needs of them.
    """
    vehicle = F.col("dol_vehicle_id")
    ids = F.struct(
        F.count(vehicle).alias("n"),
        F.avg(vehicle).alias("mean"),
        F.regr_sxx(vehicle, vehicle).alias("sq"),
        F.min(vehicle).alias("lo"),
        F.max(vehicle).alias("hi"),
    )
    tables: dict[str, DataFrame] = {}
    for name, columns in COUNTED.items():
        if not tables:
            least = F.min(vehicle).alias("dol_vehicle_id")
            counted = vehicles.groupBy(*columns).agg(F.count(F.lit(1)).alias(N_VEHICLES), least, ids.alias("ids"))
        else:
            counted = list(tables.values())[-1].groupBy(*columns).agg(F.sum(N_VEHICLES).alias(N_VEHICLES))
        tables[name] = counted.checkpoint(eager=True)
    return tables


def shared_results(vehicles: DataFrame) -> dict[str, DataFrame]:
    """Every result of the report, from one count and one sort of ``vehicles``."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        counting = pool.submit(count_vehicles, vehicles)
        sorting = pool.submit(_numbered, vehicles, PREVIEW_ROWS)
        tables, numbered = counting.result(), sorting.result()
    groups = tables["all"].drop("dol_vehicle_id").withColumnRenamed("ids", "dol_vehicle_id")
    results = {name: REPORT[name](tables[table], weight=N_VEHICLES) for name, table in COUNTED_FOR.items()}
    first = numbered.where(F.col("position") <= PREVIEW_ROWS)
    results["preview_rows"] = first.select(F.col("position").cast("int").alias("position"), "row.*")
    results["correlation_matrix"] = summary.grouped_corr_matrix(groups, NUMERIC_COLUMNS, N_VEHICLES, "dol_vehicle_id")
    results["range_series"] = _series(numbered)
    return {name: results[name] if name in results else chart(vehicles) for name, chart in REPORT.items()}


def _write(name: str, result: DataFrame, path: str, fmt: str) -> int:
    obs = Observation(f"report_{name}")
    result.observe(obs, F.count(F.lit(1)).alias("n_rows")).write.format(fmt).mode("overwrite").save(path)
    return int(obs.get["n_rows"])


def build_report(
    vehicles: DataFrame, out_dir: str, fmt: str = "parquet", parallel_jobs: int = len(REPORT)
) -> DataFrame:
    """Store every report result under ``out_dir`` and return the manifest.

    All results are computed from the same DataFrame, so from the file list
    it resolved when it was created.  The work runs in two phases of
    independent Spark jobs, submitted ``parallel_jobs`` at a time: first every
    result is computed into the checkpoint folder, and only when all of them
    succeeded is each written to ``out_dir/<name>``; a failing result
    therefore writes nothing.  The manifest (``report_name, n_rows``) is
    written last, so an interrupted run has no manifest and is ignored by
    :func:`read_report`.
    """
    spark = vehicles.sparkSession
    names = list(REPORT)
    results = shared_results(vehicles)
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        computed = list(pool.map(lambda n: results[n].checkpoint(eager=True), names))
        counts = list(pool.map(lambda nd: _write(nd[0], nd[1], f"{out_dir}/{nd[0]}", fmt), zip(names, computed)))
    manifest = spark.createDataFrame(list(zip(names, counts)), "report_name string, n_rows bigint")
    manifest.coalesce(1).write.format(fmt).mode("overwrite").save(f"{out_dir}/{MANIFEST}")
    return spark.read.format(fmt).load(f"{out_dir}/{MANIFEST}")


def read_report(spark, out_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One stored result of a complete report run."""
    spark.read.format(fmt).load(f"{out_dir}/{MANIFEST}")
    return spark.read.format(fmt).load(f"{out_dir}/{name}")
