WITH history AS (
    SELECT userid, movieid, year(make_timestamp(timestamp * 1000000))::INT AS year, rating >= 4 AS liked
    FROM ratings WHERE rating BETWEEN 0.5 AND 5 AND timestamp > 0
    QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY timestamp, rating DESC) = 1
), tested AS (
    SELECT year, userid, count(*) AS n_likes FROM history WHERE liked GROUP BY ALL
), chart AS (
    SELECT year + 1 AS year, movieid, count(*) AS n FROM history WHERE liked GROUP BY ALL
), lists AS (
    SELECT t.year, userid, movieid, coalesce(h.year = t.year AND liked, false) AS hit,
           row_number() OVER (PARTITION BY t.year, userid ORDER BY n DESC, movieid) AS rank
    FROM tested t JOIN chart USING (year) LEFT JOIN history h USING (userid, movieid)
    WHERE h.year IS NULL OR h.year >= t.year QUALIFY rank <= 10
), users AS (
    SELECT year, userid, n_likes, count(*) FILTER (hit) AS hits, coalesce(sum(1 / log2(rank + 1)) FILTER (hit), 0) AS gain
    FROM tested LEFT JOIN lists USING (year, userid) GROUP BY year, userid, n_likes
)
SELECT year, count(*) AS n_users, (SELECT count(DISTINCT movieid) FROM lists WHERE lists.year = users.year) AS n_movies,
       avg(hits / 10) AS precision, avg(hits / n_likes) AS recall,
       avg(gain / list_sum([1 / log2(place + 2) FOR place IN range(least(n_likes, 10))])) AS ndcg
FROM users GROUP BY year
