SELECT day, ts AS fetched_at, id, title, overview, len(json_keys(payload))::INT AS n_members
FROM json_payloads WHERE payload IS NOT NULL
