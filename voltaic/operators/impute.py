"""Estimate electric range for vehicles whose range was never researched.

A stored range of 0 means the range was not researched.  Vehicles with a
known (positive) range teach the estimate: the median known range of the most
specific group of alike vehicles that has enough support, backing off from
(make, model, model year, type) to (make, model, type), (make, type), (type)
and finally all vehicles.  Group medians are approximate
(Greenwald-Khanna, rank error 1/10000), computed by one aggregation per level;
each level is joined to the vehicles to estimate by its keys, with a null key
value matching null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BACKOFF_LEVELS: list[tuple[str, list[str]]] = [
    ("make_model_year_type", ["make", "model", "model_year", "electric_vehicle_type"]),
    ("make_model_type", ["make", "model", "electric_vehicle_type"]),
    ("make_type", ["make", "electric_vehicle_type"]),
    ("type", ["electric_vehicle_type"]),
    ("all", []),
]


def range_estimates(
    known: DataFrame, value: str = "electric_range", min_support: int = 3, accuracy: int = 10000
) -> dict[str, DataFrame]:
    """Median and support of ``value`` per group at every back-off level."""
    out = {}
    for name, keys in BACKOFF_LEVELS:
        out[name] = known.groupBy(*keys).agg(
            F.percentile_approx(value, 0.5, accuracy).alias(f"_est_{name}"),
            F.count(F.lit(1)).alias(f"_n_{name}"),
        ).where(F.col(f"_n_{name}") >= (min_support if keys else 1))
    return out


def estimate_missing(
    targets: DataFrame, known: DataFrame, value: str = "electric_range", min_support: int = 3
) -> DataFrame:
    """Attach ``estimated_range``, ``basis`` (the level used) and ``n_support``.

    Every row of ``targets`` gets an estimate as long as ``known`` is not empty.
    """
    levels = range_estimates(known, value, min_support)
    out = targets
    for name, keys in BACKOFF_LEVELS:
        stats = levels[name]
        if keys:
            renamed = stats.select(*[F.col(k).alias(f"_k_{name}_{k}") for k in keys], f"_est_{name}", f"_n_{name}")
            cond = reduce(
                lambda a, b: a & b,
                [out[k].eqNullSafe(renamed[f"_k_{name}_{k}"]) for k in keys],
            )
            out = out.join(renamed, cond, "left").drop(*[f"_k_{name}_{k}" for k in keys])
        else:
            # The all-vehicles level is one row: attach it as scalars.
            row = stats.select(F.struct(f"_est_{name}", f"_n_{name}")).scalar()
            out = out.withColumn(f"_est_{name}", row[f"_est_{name}"]).withColumn(f"_n_{name}", row[f"_n_{name}"])
    estimate = F.coalesce(*[F.col(f"_est_{n}") for n, _ in BACKOFF_LEVELS])
    basis = F.coalesce(*[F.when(F.col(f"_est_{n}").isNotNull(), F.lit(n)) for n, _ in BACKOFF_LEVELS])
    support = F.coalesce(*[F.col(f"_n_{n}") for n, _ in BACKOFF_LEVELS])
    helper = [c for c in out.columns if c.startswith("_est_") or c.startswith("_n_")]
    return out.select(
        *[c for c in out.columns if c not in helper],
        estimate.cast("int").alias("estimated_range"),
        basis.alias("basis"),
        support.cast("long").alias("n_support"),
    )


def impute_range(vehicles: DataFrame, min_support: int = 3) -> DataFrame:
    """Estimated range of every vehicle whose stored range is 0.

    Returns ``dol_vehicle_id, vin, make, model, model_year,
    electric_vehicle_type, estimated_range, basis, n_support``.
    """
    cols = ["dol_vehicle_id", "vin", "make", "model", "model_year", "electric_vehicle_type"]
    known = vehicles.where(F.col("electric_range") > 0)
    targets = vehicles.where(F.col("electric_range") == 0).select(*cols)
    return estimate_missing(targets, known, "electric_range", min_support)
