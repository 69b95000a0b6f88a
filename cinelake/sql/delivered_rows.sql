-- The accepted lines of both CSV deliveries, with their fields found by each file's header.
WITH lines AS (
    SELECT delivery, file_name, line_no, split_part(file_name, '/', 1) AS table_name,
           regexp_replace(line, '\r$', '') AS line
    FROM (SELECT 1 AS delivery, * FROM csv_lines UNION ALL SELECT 2, * FROM catalog_lines)
), split AS (
    SELECT *, [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM lines
    WHERE table_name IN ('ratings', 'tags', 'movies', 'links') AND line <> ''
      AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
), named AS (
    SELECT s.delivery, s.table_name,
           map([lower(name) FOR name IN h.fields], list_resize(s.fields, len(h.fields))) AS field
    FROM split s JOIN split h ON h.delivery = s.delivery AND h.file_name = s.file_name AND h.line_no = 1
    WHERE s.line <> h.line AND len(s.fields) = len(h.fields)
      AND list_has_all([lower(name) FOR name IN h.fields], CASE s.table_name
          WHEN 'ratings' THEN ['userid', 'movieid', 'rating', 'timestamp']
          WHEN 'tags' THEN ['userid', 'movieid', 'tag', 'timestamp']
          WHEN 'movies' THEN ['movieid', 'title', 'genres'] ELSE ['movieid', 'imdbid', 'tmdbid'] END)
)
SELECT delivery, table_name,
       try_cast(field['userid'] AS BIGINT) AS userid, try_cast(field['movieid'] AS BIGINT) AS movieid,
       try_cast(field['rating'] AS DOUBLE) AS rating, try_cast(field['timestamp'] AS BIGINT) AS timestamp,
       field['tag'] AS tag, field['title'] AS title, field['genres'] AS genres, field['imdbid'] AS imdbid,
       try_cast(field['tmdbid'] AS BIGINT) AS tmdbid
FROM named
WHERE len([n FOR n IN [field['userid'], field['movieid'], field['tmdbid'], field['timestamp']]
           IF n IS NOT NULL AND (NOT regexp_full_match(n, '[+-]?\d+') OR try_cast(n AS BIGINT) IS NULL)]) = 0
  AND coalesce(regexp_full_match(field['rating'], '[+-]?(\d+\.?\d*|\.\d+)'), true)
