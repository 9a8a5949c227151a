-- Records, null values, empty values and longest value per map key.
SELECT e.key AS detail_key, count(*) AS n_records,
       count(*) FILTER (WHERE e.value IS NULL) AS n_null_value,
       count(*) FILTER (WHERE e.value = '') AS n_empty_value,
       CAST(max(length(e.value)) AS INTEGER) AS max_value_length
FROM (SELECT unnest(map_entries(details)) AS e FROM raw_records WHERE details IS NOT NULL)
GROUP BY e.key
