WITH after AS (
    SELECT 'both' AS situation, 'merged' AS action, true AS written,
           count(*) AS n_rows, count(DISTINCT id) AS n_ids, coalesce(sum(vote_count), 0)::BIGINT AS total_votes
    FROM merged_snapshot
    UNION ALL
    SELECT unnest(['snapshot_only', 'no_prefix']), 'kept', false,
           count(*), count(DISTINCT id), coalesce(sum(vote_count), 0)::BIGINT
    FROM movie_docs
    UNION ALL
    SELECT 'update_only', 'bootstrapped', true, count(*), count(DISTINCT id), coalesce(sum(vote_count), 0)::BIGINT
    FROM newest_lines
)
SELECT * FROM after UNION ALL SELECT 'neither', 'failed', false, NULL, NULL, NULL
