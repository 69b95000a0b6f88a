WITH liked AS (
    SELECT userid, movieid, count(*) OVER (PARTITION BY movieid) AS fans FROM current_ratings WHERE rating >= 4
), pairs AS (
    SELECT a.movieid AS source, b.movieid AS target, count(*) / sqrt(min(a.fans * b.fans)) AS similarity
    FROM liked a JOIN liked b ON a.userid = b.userid AND a.movieid <> b.movieid GROUP BY 1, 2 HAVING count(*) >= 2
), neighbours AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY source ORDER BY round(similarity, 9) DESC, target) <= 20
), scores AS (
    SELECT userid, target AS movieid, sum(similarity) AS score
    FROM liked JOIN neighbours ON source = liked.movieid GROUP BY 1, 2
)
SELECT userid, (row_number() OVER (PARTITION BY userid ORDER BY round(score, 9) DESC, movieid))::INT AS rank,
       movieid, score
FROM scores ANTI JOIN ratings USING (userid, movieid)
QUALIFY rank <= 10
