WITH usable AS (
    SELECT * FROM dated_documents WHERE budget > 0 AND revenue > 0 AND released IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revenue DESC, budget DESC, release_date DESC) = 1
)
SELECT genre, (year(released) // 10 * 10)::INT AS decade, count(*) AS n_movies,
       sum(budget)::BIGINT AS total_budget, sum(revenue)::BIGINT AS total_revenue,
       count(*) FILTER (revenue > budget) AS n_profitable, median(revenue / budget) AS median_return
FROM movie_genres JOIN movie_links USING (movieid) JOIN usable ON id = tmdbid
GROUP BY ALL
