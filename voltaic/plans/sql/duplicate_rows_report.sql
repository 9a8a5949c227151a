-- Distinct rows stored more than once, with their number of copies.
SELECT vin, county, city, state, postal_code, model_year, make, model, electric_vehicle_type,
       cafv_eligibility, electric_range, base_msrp, legislative_district, dol_vehicle_id,
       vehicle_location, electric_utility, census_tract_2020, count(*) AS copies
FROM registrations
GROUP BY ALL
HAVING count(*) > 1
