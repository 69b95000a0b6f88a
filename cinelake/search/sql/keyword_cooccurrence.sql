WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS n FROM keyword_sets
)
SELECT a.name AS keyword_a, b.name AS keyword_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT id) FROM keyword_sets) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.name < b.name
GROUP BY a.name, b.name, a.n, b.n HAVING count(*) >= 2
