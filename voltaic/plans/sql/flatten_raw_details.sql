-- One row per map entry of every raw record; a null or empty map gives one row of nulls.
SELECT id, name, e.key AS detail_key, e.value AS detail_value
FROM (
  SELECT id, name,
         unnest(CASE WHEN details IS NULL OR cardinality(details) = 0
                     THEN [CAST(NULL AS STRUCT(key VARCHAR, value VARCHAR))]
                     ELSE map_entries(details) END) AS e
  FROM raw_records
)
