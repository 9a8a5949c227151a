-- Row count, null count and bounds of every raw-table column; none for the map.
SELECT 'id' AS column_name, count(*) AS n_rows, count(*) - count(id) AS n_null, CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value FROM raw_records
UNION ALL
SELECT 'name' AS column_name, count(*) AS n_rows, count(*) - count(name) AS n_null, CAST(min(name) AS VARCHAR) AS min_value, CAST(max(name) AS VARCHAR) AS max_value FROM raw_records
UNION ALL
SELECT 'details' AS column_name, count(*) AS n_rows, count(*) - count(details) AS n_null, CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value FROM raw_records
UNION ALL
SELECT 'some_column' AS column_name, count(*) AS n_rows, count(*) - count(some_column) AS n_null, CAST(min(some_column) AS VARCHAR) AS min_value, CAST(max(some_column) AS VARCHAR) AS max_value FROM raw_records
UNION ALL
SELECT 'another_column' AS column_name, count(*) AS n_rows, count(*) - count(another_column) AS n_null, CAST(min(another_column) AS VARCHAR) AS min_value, CAST(max(another_column) AS VARCHAR) AS max_value FROM raw_records
