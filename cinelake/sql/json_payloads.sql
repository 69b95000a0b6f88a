-- Successful responses with their body if it is a JSON object, and its members if they have the right type.
SELECT tmdb_id, ts, ts::DATE AS day, content, payload,
       CASE WHEN json_type(payload, '$.id') LIKE '%BIGINT' THEN try_cast(payload ->> 'id' AS BIGINT) END AS id,
       CASE WHEN json_type(payload, '$.title') = 'VARCHAR' THEN payload ->> 'title' END AS title,
       CASE WHEN json_type(payload, '$.release_date') = 'VARCHAR' THEN payload ->> 'release_date' END AS release_date,
       CASE WHEN json_type(payload, '$.budget') LIKE '%BIGINT'
            THEN try_cast(payload ->> 'budget' AS BIGINT) END AS budget,
       CASE WHEN json_type(payload, '$.revenue') LIKE '%BIGINT'
            THEN try_cast(payload ->> 'revenue' AS BIGINT) END AS revenue,
       CASE WHEN json_type(payload, '$.vote_average') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(payload ->> 'vote_average' AS DOUBLE) END AS vote_average,
       CASE WHEN json_type(payload, '$.vote_count') LIKE '%BIGINT'
            THEN try_cast(payload ->> 'vote_count' AS BIGINT) END AS vote_count,
       CASE WHEN json_type(payload, '$.tagline') = 'VARCHAR' THEN payload ->> 'tagline' END AS tagline,
       CASE WHEN json_type(payload, '$.overview') = 'VARCHAR' THEN payload ->> 'overview' END AS overview
FROM (
    SELECT *, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content END AS payload
    FROM fetch_log WHERE http_status = 200
)
