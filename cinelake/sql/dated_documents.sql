-- Stored documents with their release as a date, if it is real and written in full.
SELECT *, try_cast(regexp_extract(release_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS released
FROM movie_docs
