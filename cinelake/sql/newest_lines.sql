-- The newest waiting line of each id.
SELECT * EXCLUDE (arrived_at) FROM doc_changes WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_day DESC, line_id DESC) = 1
