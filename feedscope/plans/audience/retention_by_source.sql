WITH $logs, $first_visits,
cohorts AS (SELECT *, count(*) OVER (PARTITION BY channel, cohort_date) AS cohort_users FROM first_visits)
SELECT channel, cohort_date, (dt - cohort_date)::INT AS day_n, cohort_users, count(DISTINCT user_id) AS active_users,
       active_users / cohort_users AS retention
FROM cohorts JOIN feed USING (user_id) GROUP BY 1, 2, 3, 4
