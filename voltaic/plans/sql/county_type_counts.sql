-- Vehicles per county split by battery and plug-in hybrid type.
SELECT county,
       count(*) AS n_vehicles,
       count(*) FILTER (WHERE electric_vehicle_type = 'Battery Electric Vehicle (BEV)') AS n_bev,
       count(*) FILTER (WHERE electric_vehicle_type = 'Plug-in Hybrid Electric Vehicle (PHEV)') AS n_phev,
       count(*) FILTER (WHERE electric_vehicle_type = 'Battery Electric Vehicle (BEV)') / count(*) AS bev_share
FROM registrations
GROUP BY county
