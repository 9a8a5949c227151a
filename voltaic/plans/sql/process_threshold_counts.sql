-- Raw records with some_column above 100, counted per another_column as stored.
SELECT another_column, count(*) AS count
FROM raw_records
WHERE some_column > 100
GROUP BY another_column
