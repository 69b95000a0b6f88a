WITH normed AS (
    SELECT * FROM current_ratings
    JOIN (SELECT movieid, sqrt(sum(rating * rating)) AS norm FROM current_ratings GROUP BY movieid) USING (movieid)
), pairs AS (
    SELECT a.movieid, b.movieid AS similar_movieid, count(*) AS n_common,
           sum(a.rating * b.rating) / min(a.norm * b.norm) AS cosine
    FROM normed a JOIN normed b ON a.userid = b.userid AND a.movieid <> b.movieid GROUP BY 1, 2
)
SELECT movieid, (row_number() OVER (PARTITION BY movieid ORDER BY round(cosine, 9) DESC, similar_movieid))::INT AS rank,
       similar_movieid, n_common, cosine
FROM pairs WHERE n_common >= 5
QUALIFY rank <= 20
