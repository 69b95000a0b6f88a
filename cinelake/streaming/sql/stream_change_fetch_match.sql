SELECT feed_day, id, ts AS answered_at, http_status
FROM (SELECT DISTINCT feed_day, unnest(ids) AS id FROM listed_pages)
LEFT JOIN fetch_log ON tmdb_id = id AND http_status IN (200, 404) AND ts::DATE BETWEEN feed_day AND feed_day + 1
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_day, id ORDER BY ts, http_status) = 1
