WITH lines AS (
    SELECT file_day, id,
           EXISTS (SELECT 1 FROM movie_docs d WHERE d.id = c.id)
           OR EXISTS (SELECT 1 FROM doc_changes e WHERE e.id = c.id AND e.file_day < c.file_day) AS known
    FROM doc_changes c
), days AS (
    SELECT file_day, count(*) AS n_lines, count(*) - count(id) AS n_rejected,
           count(DISTINCT id) FILTER (NOT known) AS n_inserted, count(DISTINCT id) FILTER (known) AS n_replaced
    FROM lines GROUP BY file_day
)
SELECT *,
       ((SELECT count(DISTINCT id) FROM movie_docs) + sum(n_inserted) OVER (ORDER BY file_day))::BIGINT AS n_ids_after
FROM days
