WITH RECURSIVE steps AS (
    SELECT movieid AS source, lead(movieid) OVER (PARTITION BY userid ORDER BY timestamp, movieid) AS target
    FROM current_ratings
), edges AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM steps WHERE target IS NOT NULL GROUP BY source, target
), nodes AS MATERIALIZED (
    SELECT source AS movieid, count(target) = 0 AS dead_end, count(*) OVER () AS n FROM steps GROUP BY source
), ranks AS (
    SELECT 0 AS pass, movieid, dead_end, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT pass + 1, movieid, dead_end, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(CASE WHEN dead_end THEN score ELSE 0 END) OVER () / n)
    FROM ranks LEFT JOIN (
        SELECT target, sum(score * share) AS received FROM ranks JOIN edges ON source = movieid GROUP BY target
    ) ON target = movieid
    WHERE pass < 20
)
SELECT movieid, score AS pagerank, (SELECT count(*) FROM edges WHERE target = movieid) AS n_sources
FROM ranks WHERE pass = 20
