WITH days AS (
    SELECT DISTINCT user_name, event_date, min(event_date) OVER (PARTITION BY user_name) AS cohort_date
    FROM ${user_clicks}
), cohorts AS (
    SELECT cohort_date, count(DISTINCT user_name) AS cohort_size FROM days GROUP BY cohort_date
)
SELECT cohort_date, (event_date - cohort_date)::INT AS days_later, count(*) AS users, cohort_size,
    count(*) / cohort_size AS retention
FROM days JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, days_later, cohort_size
