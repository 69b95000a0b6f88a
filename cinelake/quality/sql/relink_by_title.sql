-- DuckDB's levenshtein counts bytes, so single edits are spelled out on code points.
WITH targets AS (
    SELECT movieid, regexp_extract(title, ' \((\d{4})\) *$', 1) AS year,
           regexp_replace(lower(regexp_replace(string_split(title, ' (')[1], '(?s)^(.*), The$', 'The \1')),
                          '[^\p{L}\p{N}]', '', 'g') AS a
    FROM movie_catalog WHERE movieid NOT IN (SELECT movieid FROM movie_links JOIN movie_docs ON id = tmdbid)
), titles AS (
    SELECT id, release_date[1:4] AS year, regexp_replace(lower(title), '[^\p{L}\p{N}]', '', 'g') AS b
    FROM movie_docs WHERE id IS NOT NULL
), cuts AS (
    SELECT *, unnest(range(greatest(length(a), length(b)))) AS n
    FROM targets JOIN titles USING (year)
    WHERE year <> '' AND a <> '' AND b <> '' AND abs(length(a) - length(b)) <= 1
)
SELECT movieid, id AS tmdb_id, min((a <> b)::INT) AS distance, count(*) OVER (PARTITION BY movieid) AS n_candidates
FROM cuts
WHERE left(a, n) = left(b, n)
  AND (substr(a, n + 2) IN (substr(b, n + 1), substr(b, n + 2)) OR substr(a, n + 1) = substr(b, n + 2))
GROUP BY movieid, id
