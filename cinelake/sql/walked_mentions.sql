-- The ids on the pages that each poll reaches, following it page by page.
WITH RECURSIVE good AS (
    SELECT * FROM listed_pages WHERE total_pages IS NOT NULL
), reached AS (
    SELECT * FROM good WHERE page = 1
    UNION ALL
    SELECT g.* FROM reached r JOIN good g ON g.walk_id = r.walk_id AND g.page = r.page + 1
    WHERE r.total_pages > r.page
)
SELECT * FROM (SELECT walk_id, feed_day, unnest(ids) AS id FROM reached) WHERE id IS NOT NULL
