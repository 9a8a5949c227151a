"""Where vehicles are registered: utilities, map points and filter counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.rows import row_hash
from voltaic.operators.membership import split_by_keys

#: Filters of the dashboard, in the order in which a combination names them.
FILTERS = ["county", "make", "model_year", "electric_vehicle_type"]
_NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?)"
_POINT = rf"\APOINT \({_NUMBER} {_NUMBER}\)\z"


def utility_counts(vehicles: DataFrame) -> DataFrame:
    """``utility`` and ``n_vehicles``, the rows that list it.

    ``electric_utility`` joins names by ``||``.  A vehicle counts in full, and once,
    for each of its utilities; empty names are left out.
    """
    names = F.array_remove(F.array_distinct(F.split("electric_utility", r"\|\|")), "")
    return vehicles.select(F.explode(names).alias("utility")).groupBy("utility").agg(
        F.count(F.lit(1)).alias("n_vehicles")
    )


def map_points(vehicles: DataFrame) -> DataFrame:
    """``lon``, ``lat`` and the number ``n`` of vehicles there.

    Vehicles whose location isn't the text of a valid point share the row with null
    coordinates.
    """
    location = F.col("vehicle_location")
    part = lambda at: F.when(location.rlike(_POINT), F.regexp_extract(location, _POINT, at)).cast("double")
    points = vehicles.select(part(1).alias("lon"), part(2).alias("lat"))
    valid = F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)
    kept = points.select(F.when(valid, F.col("lon")).alias("lon"), F.when(valid, F.col("lat")).alias("lat"))
    return kept.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n"))


def filter_cube(vehicles: DataFrame) -> DataFrame:
    """Vehicle counts for every combination of the dashboard's filters.

    ``filters`` names the columns that a row fixes, joined by commas; the others are
    null.  ``n`` counts rows and ``n_vehicles`` distinct vehicle ids.  An id whose
    rows agree in all filters adds one wherever its combination counts, so such ids
    are summed up per combination first.  Only ids with several combinations are
    told apart in each of the 16 sets of filters.
    """
    combination = row_hash(FILTERS)
    ids = vehicles.where(F.col("dol_vehicle_id").isNotNull()).groupBy("dol_vehicle_id")
    ids = ids.agg(F.min(combination).alias("_combination"), F.max(combination).alias("_last"))
    single = F.col("_combination") == F.col("_last")
    settled = ids.where(single).groupBy("_combination").agg(F.count(F.lit(1)).alias("_ids"))
    rows = vehicles.groupBy(*FILTERS).agg(F.count(F.lit(1)).alias("_rows"))
    rows = rows.withColumn("_combination", combination).join(settled, "_combination", "left")
    several = ids.where(~single).select("dol_vehicle_id")
    _, others = split_by_keys(vehicles.select(*FILTERS, "dol_vehicle_id"), several, F.col("dol_vehicle_id"))
    several = others.distinct().join(several, "dol_vehicle_id", "left_semi")

    named = F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in FILTERS]).alias("filters")
    sums = rows.cube(*FILTERS).agg(
        named, F.sum("_rows").alias("n"), F.coalesce(F.sum("_ids"), F.lit(0)).alias("n_vehicles")
    )
    shared = several.cube(*FILTERS).agg(
        named, F.lit(0).cast("long").alias("n"), F.count_distinct("dol_vehicle_id").alias("n_vehicles")
    )
    counted = sums.unionByName(shared).groupBy("filters", *FILTERS).agg(F.sum("n").alias("n"), F.sum("n_vehicles").alias("n_vehicles"))
    return counted.select("filters", *FILTERS, "n", "n_vehicles")
