SELECT ts::DATE AS day, count(*) AS n_responses, count(DISTINCT tmdb_id) AS n_ids,
       count(*) FILTER (http_status <> 200) AS n_failed,
       count(*) FILTER (http_status = 200 AND json_valid(content) AND regexp_matches(content, '^\s*\{')) AS n_exported,
       min(ts) FILTER (http_status = 200) AS first_success, max(ts) FILTER (http_status = 200) AS last_success
FROM fetch_log WHERE tmdb_id IN (SELECT id FROM id_export)
GROUP BY ALL
