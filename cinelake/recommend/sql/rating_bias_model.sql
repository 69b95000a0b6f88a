WITH RECURSIVE centred AS MATERIALIZED (
    SELECT userid, movieid, rating, avg(rating) OVER () AS mean FROM current_ratings
), sides AS MATERIALIZED (
    SELECT 'user' AS kind, userid AS id, 'movie' AS other_kind, movieid AS other_id, rating, mean FROM centred
    UNION ALL SELECT 'movie', movieid, 'user', userid, rating, mean FROM centred
), fits AS (
    SELECT 0 AS step, 'user' AS kind, userid AS id, count(*) AS n_ratings, 0::DOUBLE AS bias
    FROM centred GROUP BY userid
    UNION ALL
    SELECT step + 1, other_kind, other_id, count(*), sum(rating - mean - bias) / (count(*) + 10)
    FROM fits JOIN sides USING (kind, id) WHERE step < 20 GROUP BY step, other_kind, other_id
)
SELECT kind, id, n_ratings, (SELECT avg(rating) FROM centred) + bias AS baseline FROM fits WHERE step >= 19
