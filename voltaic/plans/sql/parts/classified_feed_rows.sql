-- Every envelope row typed and classified: accepted (null reason), short_row or bad_integer.
-- uses: read_feed_envelopes AS env
, short AS (
  SELECT *, cells IS NULL OR len(cells) < 25 AS is_short FROM env
),
classified AS (
  SELECT page_id, row_pos, n_cells, cells,
         cells[9] AS vin,
         cells[10] AS county,
         cells[11] AS city,
         cells[12] AS state,
         cells[13] AS postal_code,
         TRY_CAST(regexp_extract(cells[14], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) AS model_year,
         cells[15] AS make,
         cells[16] AS model,
         cells[17] AS electric_vehicle_type,
         cells[18] AS cafv_eligibility,
         TRY_CAST(regexp_extract(cells[19], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) AS electric_range,
         TRY_CAST(regexp_extract(cells[20], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) AS base_msrp,
         TRY_CAST(regexp_extract(cells[21], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) AS legislative_district,
         TRY_CAST(regexp_extract(cells[22], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) AS dol_vehicle_id,
         cells[23] AS vehicle_location,
         cells[24] AS electric_utility,
         cells[25] AS census_tract_2020,
         CASE WHEN is_short THEN 'short_row' WHEN CASE WHEN (cells[14] IS NOT NULL AND cells[14] <> '' AND TRY_CAST(regexp_extract(cells[14], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN 'model_year' WHEN (cells[19] IS NOT NULL AND cells[19] <> '' AND TRY_CAST(regexp_extract(cells[19], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN 'electric_range' WHEN (cells[20] IS NOT NULL AND cells[20] <> '' AND TRY_CAST(regexp_extract(cells[20], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN 'base_msrp' WHEN (cells[21] IS NOT NULL AND cells[21] <> '' AND TRY_CAST(regexp_extract(cells[21], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN 'legislative_district' WHEN (cells[22] IS NOT NULL AND cells[22] <> '' AND TRY_CAST(regexp_extract(cells[22], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN 'dol_vehicle_id' END IS NOT NULL THEN 'bad_integer' END AS reason,
         CASE WHEN NOT is_short THEN CASE WHEN (cells[14] IS NOT NULL AND cells[14] <> '' AND TRY_CAST(regexp_extract(cells[14], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN 'model_year' WHEN (cells[19] IS NOT NULL AND cells[19] <> '' AND TRY_CAST(regexp_extract(cells[19], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN 'electric_range' WHEN (cells[20] IS NOT NULL AND cells[20] <> '' AND TRY_CAST(regexp_extract(cells[20], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN 'base_msrp' WHEN (cells[21] IS NOT NULL AND cells[21] <> '' AND TRY_CAST(regexp_extract(cells[21], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN 'legislative_district' WHEN (cells[22] IS NOT NULL AND cells[22] <> '' AND TRY_CAST(regexp_extract(cells[22], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN 'dol_vehicle_id' END END AS column_name,
         CASE WHEN NOT is_short THEN CASE WHEN (cells[14] IS NOT NULL AND cells[14] <> '' AND TRY_CAST(regexp_extract(cells[14], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN cells[14] WHEN (cells[19] IS NOT NULL AND cells[19] <> '' AND TRY_CAST(regexp_extract(cells[19], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN cells[19] WHEN (cells[20] IS NOT NULL AND cells[20] <> '' AND TRY_CAST(regexp_extract(cells[20], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN cells[20] WHEN (cells[21] IS NOT NULL AND cells[21] <> '' AND TRY_CAST(regexp_extract(cells[21], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN cells[21] WHEN (cells[22] IS NOT NULL AND cells[22] <> '' AND TRY_CAST(regexp_extract(cells[22], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) THEN cells[22] END END AS bad_value
  FROM short
)
SELECT * FROM classified
