-- Rows of the last load (greatest loaded_at) of every snapshot date.
SELECT s.*
FROM registration_snapshots s
JOIN (SELECT snapshot_date, max(loaded_at) AS m FROM registration_snapshots GROUP BY snapshot_date) l
  ON s.snapshot_date = l.snapshot_date AND s.loaded_at = l.m
