SELECT tmdb_id AS id, 'retry' AS reason, count(DISTINCT ts) AS n_failures, max(ts) AS last_try
FROM fetch_log f
WHERE NOT EXISTS (
    SELECT 1 FROM fetch_log g WHERE g.tmdb_id = f.tmdb_id AND g.http_status IN (200, 404) AND g.ts >= f.ts
)
GROUP BY tmdb_id
UNION ALL
SELECT id, 'never_fetched', 0, NULL
FROM (
    SELECT id FROM id_export WHERE id IS NOT NULL
    EXCEPT SELECT id FROM movie_docs EXCEPT SELECT id FROM doc_changes EXCEPT SELECT tmdb_id FROM fetch_log
)
