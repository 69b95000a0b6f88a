SELECT min(ts) AS first_success, max(ts) AS last_success FROM fetch_log WHERE http_status = 200
