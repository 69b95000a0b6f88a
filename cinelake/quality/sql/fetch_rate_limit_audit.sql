WITH loads AS (
    SELECT ts, http_status,
           count(*) OVER (ORDER BY epoch_us(ts) RANGE BETWEEN 9999999 PRECEDING AND CURRENT ROW) AS requests
    FROM fetch_log
)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_requests, max(requests) AS peak_load,
       count(*) FILTER (requests > 40) AS n_over_limit, count(*) FILTER (http_status = 429) AS n_throttled
FROM loads GROUP BY ALL
