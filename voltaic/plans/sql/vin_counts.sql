-- Rows, distinct vehicle ids and row share per vin, null as its own group.
SELECT vin,
       count(*) AS n_rows,
       count(DISTINCT dol_vehicle_id) AS n_vehicles,
       count(*) / (SELECT count(*) FROM registrations) AS share
FROM registrations
GROUP BY vin
