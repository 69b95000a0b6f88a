WITH scores AS (
    SELECT movieid, count(*) AS n_ratings,
           (sum(rating) + 25 * (SELECT avg(rating) FROM current_ratings)) / (count(*) + 25) AS score
    FROM current_ratings GROUP BY movieid
)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movieid))::INT AS rank,
       movieid, title, n_ratings, score
FROM scores JOIN movie_genres USING (movieid) JOIN movie_catalog USING (movieid)
QUALIFY rank <= 20
