-- Row count, null count and bounds of every vehicle column.
SELECT 'vin' AS column_name, count(*) AS n_rows, count(*) - count(vin) AS n_null,
       CAST(min(vin) AS VARCHAR) AS min_value, CAST(max(vin) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'county' AS column_name, count(*) AS n_rows, count(*) - count(county) AS n_null,
       CAST(min(county) AS VARCHAR) AS min_value, CAST(max(county) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'city' AS column_name, count(*) AS n_rows, count(*) - count(city) AS n_null,
       CAST(min(city) AS VARCHAR) AS min_value, CAST(max(city) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'state' AS column_name, count(*) AS n_rows, count(*) - count(state) AS n_null,
       CAST(min(state) AS VARCHAR) AS min_value, CAST(max(state) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'postal_code' AS column_name, count(*) AS n_rows, count(*) - count(postal_code) AS n_null,
       CAST(min(postal_code) AS VARCHAR) AS min_value, CAST(max(postal_code) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'model_year' AS column_name, count(*) AS n_rows, count(*) - count(model_year) AS n_null,
       CAST(min(model_year) AS VARCHAR) AS min_value, CAST(max(model_year) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'make' AS column_name, count(*) AS n_rows, count(*) - count(make) AS n_null,
       CAST(min(make) AS VARCHAR) AS min_value, CAST(max(make) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'model' AS column_name, count(*) AS n_rows, count(*) - count(model) AS n_null,
       CAST(min(model) AS VARCHAR) AS min_value, CAST(max(model) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'electric_vehicle_type' AS column_name, count(*) AS n_rows, count(*) - count(electric_vehicle_type) AS n_null,
       CAST(min(electric_vehicle_type) AS VARCHAR) AS min_value, CAST(max(electric_vehicle_type) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'cafv_eligibility' AS column_name, count(*) AS n_rows, count(*) - count(cafv_eligibility) AS n_null,
       CAST(min(cafv_eligibility) AS VARCHAR) AS min_value, CAST(max(cafv_eligibility) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'electric_range' AS column_name, count(*) AS n_rows, count(*) - count(electric_range) AS n_null,
       CAST(min(electric_range) AS VARCHAR) AS min_value, CAST(max(electric_range) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'base_msrp' AS column_name, count(*) AS n_rows, count(*) - count(base_msrp) AS n_null,
       CAST(min(base_msrp) AS VARCHAR) AS min_value, CAST(max(base_msrp) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'legislative_district' AS column_name, count(*) AS n_rows, count(*) - count(legislative_district) AS n_null,
       CAST(min(legislative_district) AS VARCHAR) AS min_value, CAST(max(legislative_district) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'dol_vehicle_id' AS column_name, count(*) AS n_rows, count(*) - count(dol_vehicle_id) AS n_null,
       CAST(min(dol_vehicle_id) AS VARCHAR) AS min_value, CAST(max(dol_vehicle_id) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'vehicle_location' AS column_name, count(*) AS n_rows, count(*) - count(vehicle_location) AS n_null,
       CAST(min(vehicle_location) AS VARCHAR) AS min_value, CAST(max(vehicle_location) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'electric_utility' AS column_name, count(*) AS n_rows, count(*) - count(electric_utility) AS n_null,
       CAST(min(electric_utility) AS VARCHAR) AS min_value, CAST(max(electric_utility) AS VARCHAR) AS max_value
FROM registrations
UNION ALL
SELECT 'census_tract_2020' AS column_name, count(*) AS n_rows, count(*) - count(census_tract_2020) AS n_null,
       CAST(min(census_tract_2020) AS VARCHAR) AS min_value, CAST(max(census_tract_2020) AS VARCHAR) AS max_value
FROM registrations
