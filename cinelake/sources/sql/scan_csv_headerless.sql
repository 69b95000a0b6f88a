SELECT tmdb_id AS id FROM fetch_log
