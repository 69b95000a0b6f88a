SELECT DISTINCT movieid, day, count(*) OVER (PARTITION BY movieid, day) AS n_day,
       count(*) OVER so_far AS n_total, avg(rating) OVER so_far AS mean_total,
       count(*) OVER recent AS n_30d, avg(rating) OVER recent AS mean_30d
FROM (SELECT DISTINCT *, make_timestamp(timestamp * 1000000)::DATE AS day FROM valid_ratings)
WINDOW so_far AS (PARTITION BY movieid ORDER BY day),
       recent AS (PARTITION BY movieid ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
