-- The last load of the greatest snapshot date not after 2025-02-15.
-- uses: effective_snapshots AS eff
SELECT snapshot_date, vin, county, city, state, postal_code, model_year, make, model, electric_vehicle_type, cafv_eligibility, electric_range, base_msrp, legislative_district, dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020
FROM eff
WHERE snapshot_date = (SELECT max(snapshot_date) FROM eff WHERE snapshot_date <= DATE '2025-02-15')
