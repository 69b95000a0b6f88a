WITH fetched AS (
    SELECT * FROM json_payloads WHERE id IS NOT NULL AND day = (SELECT max(day) FROM json_payloads)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, content DESC) = 1
), merged AS (
    SELECT DISTINCT * FROM movie_docs WHERE id NOT IN (SELECT id FROM fetched)
    UNION ALL BY NAME SELECT * FROM fetched
), dated AS (
    SELECT *, try_cast(regexp_extract(release_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS released
    FROM merged
)
SELECT movieid AS ml_movie_id, id AS tmdb_movie_id, genres AS ml_genre,
       year(released)::INT AS release_year, month(released)::INT AS release_month,
       day(released)::INT AS release_day, budget, revenue, d.title, vote_average, vote_count
FROM movie_links JOIN movie_catalog USING (movieid) JOIN dated d ON id = tmdbid
