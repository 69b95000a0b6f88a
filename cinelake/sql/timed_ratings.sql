-- All rating rows with their UTC time.
SELECT *, make_timestamp(timestamp * 1000000) AS rated FROM ratings
