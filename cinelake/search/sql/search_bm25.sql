WITH postings AS (
    SELECT term, tmdb_id, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY tmdb_id) AS length, sum(count(*)) OVER () AS all_lengths,
           (SELECT count(DISTINCT id) FROM movie_docs WHERE len(keywords.keywords) > 0) AS n
    FROM feed_tokens GROUP BY term, tmdb_id
), asked AS (
    SELECT DISTINCT trim(lower(tag), ' ') AS query, unnest(regexp_extract_all(lower(tag), '[\p{L}\p{N}]+')) AS term
    FROM user_tags
), scores AS (
    SELECT query, tmdb_id,
           sum(ln((n + 1) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / (all_lengths / n)))) AS score
    FROM asked JOIN postings USING (term) GROUP BY ALL
)
SELECT query, (row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, tmdb_id))::INT AS rank,
       tmdb_id, score
FROM scores QUALIFY rank <= 10
