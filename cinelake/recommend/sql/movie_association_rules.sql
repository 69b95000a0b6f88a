WITH liked AS (
    SELECT userid, movieid FROM current_ratings WHERE rating >= 4
), holders AS (
    SELECT userid, [movieid] AS movies FROM liked
    UNION ALL
    SELECT a.userid, [a.movieid, b.movieid] FROM liked a JOIN liked b ON a.userid = b.userid AND a.movieid < b.movieid
), antecedents AS (
    SELECT *, count(*) OVER (PARTITION BY movies) AS n_holders FROM holders QUALIFY n_holders >= 20
), rules AS (
    SELECT movies, movieid AS consequent, count(*) AS n_users, count(*) / min(n_holders) AS confidence
    FROM antecedents JOIN liked USING (userid) WHERE NOT list_contains(movies, movieid) GROUP BY 1, 2
)
SELECT array_to_string(movies, ',') AS antecedent, consequent, n_users, confidence,
       confidence * (SELECT count(DISTINCT userid) FROM liked)
       / (SELECT count(*) FROM liked WHERE movieid = consequent) AS lift
FROM rules WHERE n_users >= 20 AND confidence >= 0.25
