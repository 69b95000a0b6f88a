SELECT *, ts::DATE AS day FROM fetch_log WHERE http_status = 200
