-- Feed rows and pages per ingest outcome and first bad column.
-- uses: classified_feed_rows AS c
SELECT coalesce(reason, 'accepted') AS outcome, column_name, count(*) AS n_rows, count(DISTINCT page_id) AS n_pages
FROM c GROUP BY 1, 2
