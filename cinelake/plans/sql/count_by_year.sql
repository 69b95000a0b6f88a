SELECT year(rated)::INT AS year, count(*) AS n_seconds FROM (SELECT DISTINCT rated FROM timed_ratings) GROUP BY ALL
