SELECT ts::DATE AS day, http_status, count(*) AS n_rows, count(DISTINCT tmdb_id) AS n_ids,
       count(content) FILTER (http_status = 200) AS n_with_content,
       coalesce(sum(length(content)) FILTER (http_status = 200), 0)::BIGINT AS content_chars,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM fetch_log GROUP BY 1, 2
