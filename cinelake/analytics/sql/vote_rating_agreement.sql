WITH site AS (
    SELECT movieid, 2 * avg(rating) AS score FROM current_ratings GROUP BY movieid HAVING count(*) >= 10
), service AS (
    SELECT id AS tmdbid, vote_average FROM movie_docs WHERE vote_count >= 10 AND vote_average BETWEEN 0 AND 10
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY vote_count DESC, vote_average DESC) = 1
)
SELECT genre, count(*) AS n_movies, avg(score) AS mean_site, avg(vote_average) AS mean_service,
       CASE WHEN count(*) >= 3 AND count(DISTINCT score) > 1 AND count(DISTINCT vote_average) > 1
            THEN corr(score, vote_average) END AS correlation
FROM site JOIN movie_genres USING (movieid) JOIN movie_links USING (movieid) JOIN service USING (tmdbid)
GROUP BY genre
