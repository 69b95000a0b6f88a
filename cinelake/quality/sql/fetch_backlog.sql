WITH waiting AS (
    SELECT id, min(feed_day) AS waiting_since,
           (SELECT count(*) FROM movie_links JOIN ratings USING (movieid) WHERE tmdbid = id) AS n_ratings
    FROM walked_mentions
    WHERE NOT EXISTS (SELECT 1 FROM fetch_log WHERE tmdb_id = id AND http_status IN (200, 404) AND ts::DATE >= feed_day)
    GROUP BY id
)
SELECT *, row_number() OVER (ORDER BY n_ratings DESC, waiting_since, id) AS position FROM waiting
