-- Vehicles added, removed or changed (set of distinct rows) between consecutive effective dates.
-- uses: effective_snapshots AS eff
, d AS (SELECT lag(snapshot_date) OVER (ORDER BY snapshot_date) AS from_date, snapshot_date AS to_date
        FROM (SELECT DISTINCT snapshot_date FROM eff)
        QUALIFY from_date IS NOT NULL),
st AS (SELECT DISTINCT snapshot_date, vin, county, city, state, postal_code, model_year, make, model, electric_vehicle_type, cafv_eligibility, electric_range, base_msrp, legislative_district, dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020 FROM eff WHERE dol_vehicle_id IS NOT NULL),
a AS (SELECT d.from_date, d.to_date, st.* EXCLUDE (snapshot_date) FROM d JOIN st ON st.snapshot_date = d.from_date),
b AS (SELECT d.from_date, d.to_date, st.* EXCLUDE (snapshot_date) FROM d JOIN st ON st.snapshot_date = d.to_date),
diff AS (
  SELECT from_date, to_date, dol_vehicle_id FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
  UNION
  SELECT from_date, to_date, dol_vehicle_id FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
),
na AS (SELECT from_date, to_date, dol_vehicle_id, count(*) AS n FROM a GROUP BY ALL),
nb AS (SELECT from_date, to_date, dol_vehicle_id, count(*) AS n FROM b GROUP BY ALL),
ch AS (
  SELECT diff.from_date, diff.to_date, diff.dol_vehicle_id,
         CASE WHEN na.n IS NULL THEN 'added' WHEN nb.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
         na.n = 1 AND nb.n = 1 AS single
  FROM diff
  LEFT JOIN na USING (from_date, to_date, dol_vehicle_id)
  LEFT JOIN nb USING (from_date, to_date, dol_vehicle_id)
)
SELECT ch.from_date, ch.to_date, ch.dol_vehicle_id, ch.change,
       CASE WHEN ch.single THEN list_filter([CASE WHEN a.vin IS DISTINCT FROM b.vin THEN 'vin' END, CASE WHEN a.county IS DISTINCT FROM b.county THEN 'county' END, CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END, CASE WHEN a.state IS DISTINCT FROM b.state THEN 'state' END, CASE WHEN a.postal_code IS DISTINCT FROM b.postal_code THEN 'postal_code' END, CASE WHEN a.model_year IS DISTINCT FROM b.model_year THEN 'model_year' END, CASE WHEN a.make IS DISTINCT FROM b.make THEN 'make' END, CASE WHEN a.model IS DISTINCT FROM b.model THEN 'model' END, CASE WHEN a.electric_vehicle_type IS DISTINCT FROM b.electric_vehicle_type THEN 'electric_vehicle_type' END, CASE WHEN a.cafv_eligibility IS DISTINCT FROM b.cafv_eligibility THEN 'cafv_eligibility' END, CASE WHEN a.electric_range IS DISTINCT FROM b.electric_range THEN 'electric_range' END, CASE WHEN a.base_msrp IS DISTINCT FROM b.base_msrp THEN 'base_msrp' END, CASE WHEN a.legislative_district IS DISTINCT FROM b.legislative_district THEN 'legislative_district' END, CASE WHEN a.vehicle_location IS DISTINCT FROM b.vehicle_location THEN 'vehicle_location' END, CASE WHEN a.electric_utility IS DISTINCT FROM b.electric_utility THEN 'electric_utility' END, CASE WHEN a.census_tract_2020 IS DISTINCT FROM b.census_tract_2020 THEN 'census_tract_2020' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM ch
LEFT JOIN a ON ch.single AND a.from_date = ch.from_date AND a.dol_vehicle_id = ch.dol_vehicle_id
LEFT JOIN b ON ch.single AND b.to_date = ch.to_date AND b.dol_vehicle_id = ch.dol_vehicle_id
