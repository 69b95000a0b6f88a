SELECT tmdb_id, http_status, ts, CASE WHEN http_status = 200 THEN content END AS content, ts::DATE AS day FROM fetch_log
