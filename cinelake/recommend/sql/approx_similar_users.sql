WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY userid) AS size FROM (SELECT DISTINCT userid, movieid FROM ratings)
    QUALIFY size >= 10
)
SELECT a.userid AS user_a, b.userid AS user_b, count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM seen a JOIN seen b ON a.movieid = b.movieid AND a.userid < b.userid
WHERE least(a.size, b.size) >= 0.6 * greatest(a.size, b.size)
GROUP BY a.userid, b.userid, a.size, b.size HAVING jaccard >= 0.6
