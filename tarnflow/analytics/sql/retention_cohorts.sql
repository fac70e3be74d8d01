WITH activity AS (
    SELECT DISTINCT user_id, date_trunc('week', event_timestamp)::DATE AS monday
    FROM lake WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), joined AS (SELECT user_id, min(monday) AS cohort_week FROM activity GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM joined GROUP BY cohort_week)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, cohort_size, count(*) AS active_users,
    count(*) / cohort_size AS retention
FROM activity JOIN joined USING (user_id) JOIN cohorts USING (cohort_week) GROUP BY cohort_week, monday, cohort_size
