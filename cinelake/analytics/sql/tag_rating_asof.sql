SELECT t.*, r.rating, r.timestamp AS rated_at
FROM user_tags t LEFT JOIN LATERAL (
    SELECT * FROM valid_ratings v WHERE v.userid = t.userid AND v.movieid = t.movieid AND v.timestamp <= t.timestamp
    ORDER BY v.timestamp DESC, v.rating DESC LIMIT 1
) r ON true
