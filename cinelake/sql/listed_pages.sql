-- Distinct successful pages of the change feed that have a results list, with its usable ids.
SELECT walk_id, feed_day, page,
       CASE WHEN json_type(body, '$.total_pages') LIKE '%BIGINT'
            THEN try_cast(body ->> 'total_pages' AS BIGINT) END AS total_pages,
       [try_cast(trim(id::VARCHAR, '"') AS BIGINT) FOR id IN json_extract(body, '$.results[*].id')
        IF regexp_full_match(id::VARCHAR, '-?\d+|"\d+"')] AS ids
FROM (
    SELECT DISTINCT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body)
    FROM change_pages WHERE http_status = 200
)
WHERE json_type(body, '$.results') = 'ARRAY'
