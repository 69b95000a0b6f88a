WITH days AS (
    SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM fetch_log WHERE http_status = 200
)
SELECT day, day || '.json' AS file_name,
       count(*) FILTER (http_status = 200) AS n_success, count(*) FILTER (http_status <> 200) AS n_failed,
       min(ts) FILTER (http_status = 200) AS first_success, max(ts) FILTER (http_status = 200) AS last_success
FROM days LEFT JOIN fetch_log ON ts::DATE = day
GROUP BY day
