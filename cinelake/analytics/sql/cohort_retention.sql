WITH active AS (
    SELECT DISTINCT userid, date_trunc('month', rated)::DATE AS month FROM timed_ratings WHERE timestamp > 0
), cohorts AS (
    SELECT userid, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM active GROUP BY userid
)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, count(*) AS n_active, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (userid)
GROUP BY cohort, months_since, cohort_size
