SELECT feed_day, id, count(*) AS n_mentions, count(DISTINCT walk_id) AS n_walks FROM walked_mentions GROUP BY ALL
