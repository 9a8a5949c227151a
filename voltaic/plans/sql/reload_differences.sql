-- For dates loaded twice or more: ids whose set of distinct rows differs between the last two loads.
WITH l AS (
  SELECT snapshot_date, loaded_at, row_number() OVER (PARTITION BY snapshot_date ORDER BY loaded_at DESC) AS r
  FROM (SELECT DISTINCT snapshot_date, loaded_at FROM registration_snapshots)
),
p AS (
  SELECT n.snapshot_date, o.loaded_at AS old_loaded_at, n.loaded_at AS new_loaded_at
  FROM l n JOIN l o ON n.snapshot_date = o.snapshot_date AND n.r = 1 AND o.r = 2
),
st AS (SELECT DISTINCT snapshot_date, loaded_at, vin, county, city, state, postal_code, model_year, make, model, electric_vehicle_type, cafv_eligibility, electric_range, base_msrp, legislative_district, dol_vehicle_id, vehicle_location, electric_utility, census_tract_2020 FROM registration_snapshots WHERE dol_vehicle_id IS NOT NULL),
a AS (SELECT p.*, st.* EXCLUDE (snapshot_date, loaded_at) FROM p JOIN st ON st.snapshot_date = p.snapshot_date AND st.loaded_at = p.old_loaded_at),
b AS (SELECT p.*, st.* EXCLUDE (snapshot_date, loaded_at) FROM p JOIN st ON st.snapshot_date = p.snapshot_date AND st.loaded_at = p.new_loaded_at),
diff AS (
  SELECT snapshot_date, dol_vehicle_id FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
  UNION
  SELECT snapshot_date, dol_vehicle_id FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
),
ia AS (SELECT DISTINCT snapshot_date, dol_vehicle_id FROM a),
ib AS (SELECT DISTINCT snapshot_date, dol_vehicle_id FROM b)
SELECT diff.snapshot_date, p.old_loaded_at, p.new_loaded_at, diff.dol_vehicle_id,
       CASE WHEN ia.dol_vehicle_id IS NULL THEN 'added' WHEN ib.dol_vehicle_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM diff
JOIN p USING (snapshot_date)
LEFT JOIN ia USING (snapshot_date, dol_vehicle_id)
LEFT JOIN ib USING (snapshot_date, dol_vehicle_id)
