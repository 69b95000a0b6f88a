WITH RECURSIVE passes AS (
    SELECT DISTINCT userid, movieid, false AS settled FROM ratings
    UNION ALL
    SELECT userid, movieid, bool_and(strong) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY userid), count(*) OVER (PARTITION BY movieid)) >= 10 AS strong
        FROM passes WHERE NOT settled
    )
    QUALIFY strong
)
SELECT 'user' AS kind, userid AS id, count(*) AS degree FROM passes WHERE settled GROUP BY userid
UNION ALL SELECT 'movie', movieid, count(*) FROM passes WHERE settled GROUP BY movieid
