-- Raw text profile of each payload position of rows with at least 25 cells.
-- uses: read_feed_envelopes AS env
SELECT 'vin' AS column_name, 8 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[9] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[9] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[9], '^[ \t\n]+$')) AS n_blank,
       CAST(NULL AS BIGINT) AS n_invalid,
       CAST(min(length(cells[9])) AS INTEGER) AS min_length, CAST(max(length(cells[9])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'county' AS column_name, 9 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[10] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[10] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[10], '^[ \t\n]+$')) AS n_blank,
       CAST(NULL AS BIGINT) AS n_invalid,
       CAST(min(length(cells[10])) AS INTEGER) AS min_length, CAST(max(length(cells[10])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'city' AS column_name, 10 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[11] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[11] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[11], '^[ \t\n]+$')) AS n_blank,
       CAST(NULL AS BIGINT) AS n_invalid,
       CAST(min(length(cells[11])) AS INTEGER) AS min_length, CAST(max(length(cells[11])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'state' AS column_name, 11 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[12] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[12] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[12], '^[ \t\n]+$')) AS n_blank,
       CAST(NULL AS BIGINT) AS n_invalid,
       CAST(min(length(cells[12])) AS INTEGER) AS min_length, CAST(max(length(cells[12])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'postal_code' AS column_name, 12 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[13] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[13] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[13], '^[ \t\n]+$')) AS n_blank,
       CAST(NULL AS BIGINT) AS n_invalid,
       CAST(min(length(cells[13])) AS INTEGER) AS min_length, CAST(max(length(cells[13])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'model_year' AS column_name, 13 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[14] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[14] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[14], '^[ \t\n]+$')) AS n_blank,
       count(*) FILTER (WHERE cells[14] IS NOT NULL AND cells[14] <> '' AND TRY_CAST(regexp_extract(cells[14], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) AS n_invalid,
       CAST(min(length(cells[14])) AS INTEGER) AS min_length, CAST(max(length(cells[14])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'make' AS column_name, 14 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[15] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[15] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[15], '^[ \t\n]+$')) AS n_blank,
       CAST(NULL AS BIGINT) AS n_invalid,
       CAST(min(length(cells[15])) AS INTEGER) AS min_length, CAST(max(length(cells[15])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'model' AS column_name, 15 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[16] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[16] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[16], '^[ \t\n]+$')) AS n_blank,
       CAST(NULL AS BIGINT) AS n_invalid,
       CAST(min(length(cells[16])) AS INTEGER) AS min_length, CAST(max(length(cells[16])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'electric_vehicle_type' AS column_name, 16 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[17] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[17] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[17], '^[ \t\n]+$')) AS n_blank,
       CAST(NULL AS BIGINT) AS n_invalid,
       CAST(min(length(cells[17])) AS INTEGER) AS min_length, CAST(max(length(cells[17])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'cafv_eligibility' AS column_name, 17 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[18] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[18] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[18], '^[ \t\n]+$')) AS n_blank,
       CAST(NULL AS BIGINT) AS n_invalid,
       CAST(min(length(cells[18])) AS INTEGER) AS min_length, CAST(max(length(cells[18])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'electric_range' AS column_name, 18 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[19] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[19] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[19], '^[ \t\n]+$')) AS n_blank,
       count(*) FILTER (WHERE cells[19] IS NOT NULL AND cells[19] <> '' AND TRY_CAST(regexp_extract(cells[19], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) AS n_invalid,
       CAST(min(length(cells[19])) AS INTEGER) AS min_length, CAST(max(length(cells[19])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'base_msrp' AS column_name, 19 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[20] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[20] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[20], '^[ \t\n]+$')) AS n_blank,
       count(*) FILTER (WHERE cells[20] IS NOT NULL AND cells[20] <> '' AND TRY_CAST(regexp_extract(cells[20], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) AS n_invalid,
       CAST(min(length(cells[20])) AS INTEGER) AS min_length, CAST(max(length(cells[20])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'legislative_district' AS column_name, 20 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[21] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[21] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[21], '^[ \t\n]+$')) AS n_blank,
       count(*) FILTER (WHERE cells[21] IS NOT NULL AND cells[21] <> '' AND TRY_CAST(regexp_extract(cells[21], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) AS n_invalid,
       CAST(min(length(cells[21])) AS INTEGER) AS min_length, CAST(max(length(cells[21])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'dol_vehicle_id' AS column_name, 21 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[22] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[22] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[22], '^[ \t\n]+$')) AS n_blank,
       count(*) FILTER (WHERE cells[22] IS NOT NULL AND cells[22] <> '' AND TRY_CAST(regexp_extract(cells[22], '^[ \t\n]*([+-]?[0-9]+)[ \t\n]*$', 1) AS INTEGER) IS NULL) AS n_invalid,
       CAST(min(length(cells[22])) AS INTEGER) AS min_length, CAST(max(length(cells[22])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'vehicle_location' AS column_name, 22 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[23] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[23] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[23], '^[ \t\n]+$')) AS n_blank,
       CAST(NULL AS BIGINT) AS n_invalid,
       CAST(min(length(cells[23])) AS INTEGER) AS min_length, CAST(max(length(cells[23])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'electric_utility' AS column_name, 23 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[24] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[24] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[24], '^[ \t\n]+$')) AS n_blank,
       CAST(NULL AS BIGINT) AS n_invalid,
       CAST(min(length(cells[24])) AS INTEGER) AS min_length, CAST(max(length(cells[24])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
UNION ALL
SELECT 'census_tract_2020' AS column_name, 24 AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE cells[25] IS NULL) AS n_null,
       count(*) FILTER (WHERE cells[25] = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(cells[25], '^[ \t\n]+$')) AS n_blank,
       CAST(NULL AS BIGINT) AS n_invalid,
       CAST(min(length(cells[25])) AS INTEGER) AS min_length, CAST(max(length(cells[25])) AS INTEGER) AS max_length
FROM env WHERE len(cells) >= 25
