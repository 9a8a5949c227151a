"""Declared schemas of the registry tables.

The vehicle table has 17 columns in a fixed order.  The feed carries them as
cells 8 to 24 of each positional row, after eight metadata cells.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 vehicle columns in table order, with their stored types.
VEHICLE_FIELDS: list[tuple[str, T.DataType]] = [
    ("vin", T.StringType()),
    ("county", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("postal_code", T.StringType()),
    ("model_year", T.IntegerType()),
    ("make", T.StringType()),
    ("model", T.StringType()),
    ("electric_vehicle_type", T.StringType()),
    ("cafv_eligibility", T.StringType()),
    ("electric_range", T.IntegerType()),
    ("base_msrp", T.IntegerType()),
    ("legislative_district", T.IntegerType()),
    ("dol_vehicle_id", T.LongType()),
    ("vehicle_location", T.StringType()),
    ("electric_utility", T.StringType()),
    ("census_tract_2020", T.StringType()),
]

VEHICLE_COLUMNS: list[str] = [name for name, _ in VEHICLE_FIELDS]

# The stored table schema: every column nullable.
VEHICLE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in VEHICLE_FIELDS])

# Columns typed as integers by ingest.  The feed is typed to 32-bit integers,
# so the feed's vehicle id is an INT while stored tables widen it to BIGINT.
INTEGER_COLUMNS: list[str] = [
    "model_year",
    "electric_range",
    "base_msrp",
    "legislative_district",
    "dol_vehicle_id",
]

# Numeric columns of the vehicle table, in table order.
NUMERIC_COLUMNS: list[str] = INTEGER_COLUMNS

# Feed layout: cells before the payload, and the number of payload cells.
FEED_METADATA_CELLS = 8
FEED_PAYLOAD_CELLS = len(VEHICLE_FIELDS)
FEED_MIN_CELLS = FEED_METADATA_CELLS + FEED_PAYLOAD_CELLS

# Schema of the typed feed output (ingest keeps the 32-bit vehicle id).
INGEST_SCHEMA = T.StructType(
    [
        T.StructField(n, T.IntegerType() if n in INTEGER_COLUMNS else t, True)
        for n, t in VEHICLE_FIELDS
    ]
)

FEED_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + list(VEHICLE_SCHEMA.fields)
)

RAW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("details", T.MapType(T.StringType(), T.StringType(), True)),
        T.StructField("some_column", T.IntegerType()),
        T.StructField("another_column", T.StringType()),
    ]
)
