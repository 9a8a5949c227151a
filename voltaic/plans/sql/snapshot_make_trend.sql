-- Vehicles per make at each effective date, the previous date's count, and first-seen ids.
-- uses: effective_snapshots AS eff
, c AS (SELECT snapshot_date, make, count(*) AS n FROM eff GROUP BY snapshot_date, make),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
      FROM (SELECT DISTINCT snapshot_date FROM eff)),
fs AS (SELECT dol_vehicle_id, min(snapshot_date) AS first_date FROM eff WHERE dol_vehicle_id IS NOT NULL GROUP BY 1),
nn AS (SELECT e.snapshot_date, e.make, count(DISTINCT e.dol_vehicle_id) AS n_new
       FROM eff e JOIN fs ON e.dol_vehicle_id = fs.dol_vehicle_id AND e.snapshot_date = fs.first_date
       GROUP BY e.snapshot_date, e.make)
SELECT c.snapshot_date, c.make, c.n,
       CASE WHEN d.prev IS NULL THEN NULL ELSE coalesce(p.n, 0) END AS n_prev,
       coalesce(nn.n_new, 0) AS n_new
FROM c
JOIN d ON d.snapshot_date = c.snapshot_date
LEFT JOIN c p ON p.snapshot_date = d.prev AND p.make IS NOT DISTINCT FROM c.make
LEFT JOIN nn ON nn.snapshot_date = c.snapshot_date AND nn.make IS NOT DISTINCT FROM c.make
