SELECT day, ts AS fetched_at, id, title, vote_count
FROM (SELECT DISTINCT * FROM json_payloads WHERE payload IS NOT NULL)
