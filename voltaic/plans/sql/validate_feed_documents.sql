-- Loading decision per landed document: first failing reason, or loaded with its row count.
WITH latest AS (
  SELECT source_url, arg_max(page_id, (fetched_at, page_id)) AS page_id
  FROM feed_documents WHERE http_status = 200 GROUP BY source_url
),
d AS (
  SELECT f.*, l.page_id IS NOT NULL AS is_latest,
         coalesce(CASE WHEN json_valid(f.body) THEN json_type(f.body) = 'OBJECT' END, false) AS is_object
  FROM feed_documents f LEFT JOIN latest l ON f.page_id = l.page_id
),
r AS (
  SELECT *,
         CASE WHEN http_status <> 200 THEN 'http_status'
              WHEN NOT is_latest THEN 'superseded'
              WHEN body IS NULL OR NOT is_object THEN 'bad_json'
              WHEN coalesce(CASE WHEN is_object THEN json_type(body, '$.data') END, '') <> 'ARRAY' THEN 'no_data'
         END AS reason
  FROM d
)
SELECT page_id, source_url, http_status, reason IS NULL AS loaded, reason,
       CAST(CASE WHEN reason IS NULL THEN json_array_length(body, '$.data') END AS INTEGER) AS n_rows
FROM r
