SELECT tmdb_id, http_status, ts FROM fetch_log
WHERE (SELECT max(ts)::DATE FROM fetch_log WHERE http_status = 200) - ts::DATE IN (0, 1)
