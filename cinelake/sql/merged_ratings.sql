-- The current ratings after the CSV delivery.
WITH delivered AS (
    SELECT string_split(rtrim(line, chr(13)), ',') AS f FROM csv_lines
    WHERE file_name LIKE 'ratings/%'
      AND regexp_full_match(line, '[+-]?\d+,[+-]?\d+,[+-]?(\d+\.?\d*|\.\d+),[+-]?\d+\r?')
), offered AS (
    SELECT *, true AS stored FROM ratings
    UNION ALL
    SELECT try_cast(f[1] AS BIGINT), try_cast(f[2] AS BIGINT), try_cast(f[3] AS DOUBLE), try_cast(f[4] AS BIGINT), false
    FROM delivered
)
SELECT userid, movieid, rating, timestamp,
       CASE WHEN stored THEN 'kept'
            WHEN bool_or(stored) OVER (PARTITION BY userid, movieid) THEN 'updated' ELSE 'inserted' END AS outcome
FROM offered
WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND timestamp > 0
QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY timestamp DESC, rating DESC, stored DESC) = 1
