-- The catalogue and the links, side by side, after both deliveries. A movie's last unambiguous row counts.
WITH certain AS (
    SELECT * FROM (SELECT DISTINCT * FROM delivered_rows WHERE movieid IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY delivery, table_name, movieid) = 1
), newest AS (
    SELECT * FROM certain QUALIFY delivery = max(delivery) OVER (PARTITION BY table_name, movieid)
), new_movies AS (
    SELECT movieid, title, genres FROM newest WHERE table_name = 'movies'
), new_links AS (
    SELECT movieid, imdbid, tmdbid FROM newest WHERE table_name = 'links'
)
SELECT *, listed.movieid IS NOT NULL AS is_listed
FROM (SELECT * FROM movie_catalog ANTI JOIN new_movies USING (movieid) UNION ALL SELECT * FROM new_movies) listed
FULL JOIN (SELECT * FROM movie_links ANTI JOIN new_links USING (movieid) UNION ALL SELECT * FROM new_links)
USING (movieid)
