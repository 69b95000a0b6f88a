SELECT tmdb_id, ts, strftime(ts, '%Y-%m-%d') AS day_key FROM fetch_log
