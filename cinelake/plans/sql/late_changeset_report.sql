WITH lines AS (
    SELECT file_day, id, arrived_at,
           EXISTS (SELECT 1 FROM doc_changes o WHERE o.file_day > c.file_day AND o.arrived_at < c.arrived_at) AS late,
           EXISTS (
               SELECT 1 FROM doc_changes o WHERE o.file_day > c.file_day AND o.arrived_at < c.arrived_at AND o.id = c.id
           ) AS stale
    FROM doc_changes c
)
SELECT file_day, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS n_lines,
       count(*) FILTER (late) AS n_late, count(*) FILTER (stale) AS n_stale,
       count(DISTINCT id) FILTER (stale) AS n_stale_ids
FROM lines GROUP BY file_day
