WITH gone AS (
    SELECT tmdb_id AS id, min(ts) AS gone_since FROM fetch_log f
    WHERE http_status = 404
      AND NOT EXISTS (SELECT 1 FROM fetch_log g WHERE g.tmdb_id = f.tmdb_id AND g.http_status = 200 AND g.ts >= f.ts)
    GROUP BY tmdb_id
), stored AS (
    SELECT DISTINCT id, EXISTS (SELECT 1 FROM id_export e WHERE e.id = d.id) AS in_export
    FROM movie_docs d WHERE id IS NOT NULL
)
SELECT id, in_export, gone_since,
       (SELECT count(*) FROM movie_links WHERE tmdbid = id) AS n_links,
       (SELECT count(*) FROM movie_links JOIN ratings USING (movieid) WHERE tmdbid = id) AS n_ratings
FROM stored LEFT JOIN gone USING (id)
WHERE NOT in_export OR gone_since IS NOT NULL
