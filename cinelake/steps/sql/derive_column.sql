SELECT *, regexp_replace(string_split(title, ' (')[1], '(?s)^(.*), The$', 'The \1') AS name,
       try_cast(regexp_extract(title, ' \((\d{4})\) *$', 1) AS INT) AS year
FROM movie_catalog
