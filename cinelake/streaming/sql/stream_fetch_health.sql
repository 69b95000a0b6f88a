WITH placed AS (
    SELECT http_status, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM fetch_log
)
SELECT window_start, count(*) AS n_requests, count(*) FILTER (http_status = 200) AS n_ok,
       count(*) FILTER (http_status = 404) AS n_missing, count(*) FILTER (http_status NOT IN (200, 404)) AS n_failed,
       n_failed * 10 > n_requests AS alert
FROM placed GROUP BY window_start
