-- Per vehicle id in the accepted feed or the stored table: new, missing, changed or same state.
-- uses: ingest_feed AS f
, fr AS (SELECT vin, county, city, state, postal_code, model_year, make, model, electric_vehicle_type, cafv_eligibility, electric_range, base_msrp, legislative_district, CAST(dol_vehicle_id AS BIGINT) AS dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020 FROM f WHERE dol_vehicle_id IS NOT NULL),
tr AS (SELECT vin, county, city, state, postal_code, model_year, make, model, electric_vehicle_type, cafv_eligibility, electric_range, base_msrp, legislative_district, CAST(dol_vehicle_id AS BIGINT) AS dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020 FROM registrations WHERE dol_vehicle_id IS NOT NULL),
fd AS (SELECT DISTINCT * FROM fr),
td AS (SELECT DISTINCT * FROM tr),
diff AS (
  SELECT dol_vehicle_id FROM (SELECT * FROM fd EXCEPT SELECT * FROM td)
  UNION
  SELECT dol_vehicle_id FROM (SELECT * FROM td EXCEPT SELECT * FROM fd)
),
fc AS (SELECT dol_vehicle_id, count(*) AS n FROM fr GROUP BY 1),
tc AS (SELECT dol_vehicle_id, count(*) AS n FROM tr GROUP BY 1)
SELECT coalesce(fc.dol_vehicle_id, tc.dol_vehicle_id) AS dol_vehicle_id,
       CASE WHEN tc.n IS NULL THEN 'new' WHEN fc.n IS NULL THEN 'missing'
            WHEN coalesce(fc.dol_vehicle_id, tc.dol_vehicle_id) IN (SELECT dol_vehicle_id FROM diff) THEN 'changed'
            ELSE 'same' END AS status,
       coalesce(fc.n, 0) AS n_feed_rows, coalesce(tc.n, 0) AS n_table_rows
FROM fc FULL OUTER JOIN tc ON fc.dol_vehicle_id = tc.dol_vehicle_id
