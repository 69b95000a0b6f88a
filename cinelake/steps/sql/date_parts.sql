SELECT id, year(released)::INT AS release_year, month(released)::INT AS release_month, day(released)::INT AS release_day
FROM dated_documents
