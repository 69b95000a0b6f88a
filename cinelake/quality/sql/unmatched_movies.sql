WITH rated AS (
    SELECT movieid, count(*) AS n_ratings, count(DISTINCT userid) AS n_users FROM ratings GROUP BY movieid
), explained AS (
    SELECT movieid,
           CASE WHEN c.movieid IS NULL THEN 'no_catalog_row' WHEN l.movieid IS NULL THEN 'no_link'
                WHEN tmdbid IS NULL THEN 'blank_link'
                WHEN NOT EXISTS (SELECT 1 FROM movie_docs WHERE id = tmdbid) THEN 'no_document' END AS reason,
           title, tmdbid, coalesce(n_ratings, 0) AS n_ratings, coalesce(n_users, 0) AS n_users
    FROM rated FULL JOIN movie_catalog c USING (movieid) FULL JOIN movie_links l USING (movieid)
)
SELECT * FROM explained WHERE reason IS NOT NULL
