SELECT *, year(make_timestamp(timestamp * 1000000))::INT AS year FROM user_tags
